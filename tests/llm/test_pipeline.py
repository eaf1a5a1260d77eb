from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import rows, table
from tests.llm import corpora, plain
from tonemill.llm import queries
from tonemill.llm.frames import materialize


def count_id_text_pairs(docs):
    return Counter((doc["doc_id"], doc["text"]) for doc in docs)


def test_each_stage_processes_previous_stage_output(spark, small_dir, library_ids):
    outputs = [queries.read(spark, small_dir)]
    for name, run_stage in corpus_pipeline.STAGES:
        outputs.append(materialize(run_stage(spark, outputs[-1], small_dir), name))
    assert [output.dtypes for output in outputs[1:-1]] == [outputs[0].dtypes] * 4
    raw, filtered, deduplicated, trimmed, clean, pieces = (
        rows(output.orderBy("doc_id")) for output in outputs
    )

    kept_ids = {
        row["doc_id"]
        for row in rows(queries.host_quality(spark, small_dir))
        if row["kept"]
    }
    assert filtered == [doc for doc in raw if doc["doc_id"] in kept_ids] != raw
    clusters, _ = plain.cluster_by_jaccard([doc["text"] for doc in filtered])
    assert (
        deduplicated
        == [doc for i, doc in enumerate(filtered) if i == min(clusters[i])]
        != filtered
    )
    span_results = plain.repeated_spans([doc["text"].encode() for doc in deduplicated])
    texts = [kept_bytes.decode(errors="ignore") for _, kept_bytes in span_results]
    assert trimmed == [
        doc | {"text": text, "n_chars": len(text)}
        for doc, text in zip(deduplicated, texts)
        if text
    ]
    benchmark = table(small_dir, "benchmark")
    assert (
        clean
        == [
            doc
            for doc in trimmed
            if not plain.find_benchmark_matches(doc["text"], benchmark)[0]
        ]
        != trimmed
    )
    token_ids = library_ids("byte_bpe_50k.json", [doc["text"] for doc in clean])
    assert {piece["doc_id"]: piece["doc_tokens"] for piece in pieces} == {
        doc["doc_id"]: len(ids) for doc, ids in zip(clean, token_ids)
    }


@pytest.mark.parametrize(
    ("stage", "lost_ids", "changed_ids"),
    [
        ("quality_rules", [0, 1, 2, 3, 4, 5, 6, 7, 8, None], []),
        ("ngram_jaccard_join", [4, 13, 14, 100], []),
        ("suffix_array_dedup", [6, 7, 12, 13, 100, 100], [10, 11, 14]),
        ("benchmark_decontamination", [3, 4, 5, 15], []),
    ],
)
def test_single_stage_handles_edge_cases_and_preserves_columns(
    spark, awkward_dir, stage, lost_ids, changed_ids
):
    docs_df = queries.read(spark, awkward_dir)
    output_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, awkward_dir)
    before = corpora.make_edge_case_documents()
    after = rows(output_df)
    assert output_df.dtypes == docs_df.dtypes
    assert Counter(doc["doc_id"] for doc in before) == Counter(
        [*(doc["doc_id"] for doc in after), *lost_ids]
    )
    assert (
        sorted(
            doc_id
            for doc_id, _ in count_id_text_pairs(after) - count_id_text_pairs(before)
        )
        == changed_ids
    )
    assert {doc[name] for doc in after for name in corpora.CONFLICTING_COLUMNS} == {
        "extra"
    }


def test_packing_stage_covers_all_tokens_of_edge_case_documents(
    spark, awkward_dir, library_ids
):
    docs = corpora.make_edge_case_documents()
    expected = Counter()
    for doc, ids in zip(
        docs, library_ids("byte_bpe_50k.json", [doc["text"] for doc in docs])
    ):
        expected.update(
            (doc["doc_id"], pos, plain.ids_crc32(ids[pos : pos + 2048]))
            for pos in range(0, len(ids), 2048)
        )
    pieces = rows(
        corpus_pipeline.pack_sequences(
            spark, queries.read(spark, awkward_dir), awkward_dir
        )
    )
    assert (
        Counter(
            (piece["doc_id"], piece["start"], piece["ids_crc32"]) for piece in pieces
        )
        == expected
    )
    assert max(piece["offset"] + piece["length"] for piece in pieces) == 2048


def test_full_pipeline_packs_retained_edge_case_documents(spark, awkward_dir):
    doc_ids = [
        piece["doc_id"]
        for piece in rows(corpus_pipeline.run(spark, awkward_dir))
        if piece["start"] == 0
    ]
    assert Counter(doc_ids) == Counter(
        [9, 10, 11, 12, *range(16, 28), 100, 100, None, None, -(1 << 62)]
    )


def test_empty_corpus_produces_no_pieces(spark, no_rows_dir):
    assert corpus_pipeline.run(spark, no_rows_dir).isEmpty()
