"""Predefined queries that run each corpus operator with default settings on a directory of tables.

Each query takes ``(spark, data_dir)``. Queries that write files use the session's shared scratch
directory and report on the data they read back. Tokenizer files are loaded from the directory set by
the ``TOKENIZER_DIR`` environment variable. The ``*_SQL`` constants are equivalent DuckDB queries.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.llm import (
    decontamination,
    language,
    near_vectors,
    packing,
    page_archives,
    quality,
    repeats,
    sharding,
    similarity,
    text_scoring,
    token_files,
)
from tonemill.llm.encoding import TextEncoder
from tonemill.llm.trigram_model import TrigramModel
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import get_table_path

END_ID = 1
N_SHARDS = 8
SHARD_DIMENSIONS = ["lang", "source", "n_chars"]


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def load_encoder(file_name: str, tokenizer_dir: str | None = None) -> TextEncoder:
    return TextEncoder.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name), END_ID
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL, training the text model on the documents."""
    return language.identify_languages(
        read(spark, data_dir, "pages"), TrigramModel.fit(read(spark, data_dir))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark text and summarise the matching items."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_doc, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_doc, doc_id AS id, text FROM documents
          UNION ALL SELECT false, item_id, text FROM benchmark)),
windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width,
           unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda i: words[i + 1 : i + 10])) AS run
    FROM texts WHERE NOT is_doc AND len(words) > 0),
runs AS (
    SELECT id, unnest(range(len(words) - width + 1)) AS start,
           unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1 : i + width])) AS run
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE is_doc),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE is_doc
"""


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return similarity.find_similar_documents(read(spark, data_dir))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards clustered by language, source and length, and return their locations."""
    path = new_scratch_path(spark, "shards")
    sharding.write_shards(
        read(spark, data_dir), path, SHARD_DIMENSIONS, N_SHARDS, size="n_chars"
    )
    return sharding.read_shards(spark, path).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC records in ZIP archives, then read them back and return each record's metadata."""
    path = new_scratch_path(spark, "archives")
    page_archives.write_page_archives(read(spark, data_dir, "pages"), path)
    pages = page_archives.read_page_archives(
        spark,
        path,
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha1("payload"),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as flat files of token ids and return each one's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read(spark, data_dir), path, load_encoder("word_bpe_49k.json")
    )
    return token_files.read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a context tree trained on 80% of the documents."""
    is_training = F.expr("crc32(binary(string(doc_id))) % 5 IS DISTINCT FROM 1")
    return text_scoring.score_texts(read(spark, data_dir), is_training).selectExpr(
        "doc_id", "NOT trained_on AS held_out", "* EXCEPT (doc_id, trained_on)"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the quality checks."""
    return quality.evaluate_document_quality(read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "concat_ws(',', failed_rules) AS failed_rules",
        "host_rate",
        "host_blocked",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for the removal of all duplicate substrings of at least 200 bytes."""
    return repeats.find_repeats(read(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept_bytes)) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = packing.split_into_pieces(
        read(spark, data_dir), load_encoder("byte_bpe_50k.json")
    )
    return packing.place_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, near-duplicate component and ``kept`` flag (cosine threshold 0.9)."""
    return near_vectors.find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


VECTOR_COMPONENTS_SQL = """
WITH RECURSIVE sound AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
      AND list_bool_or(list_transform(embedding, lambda x: x != 0))),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM sound a, sound b
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""
