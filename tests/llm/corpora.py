"""Small test corpora. All texts, URLs and labels are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "key row root node n_words KEPT host domain spans kept_text kept_bytes removed_spans others hit_words item_ids "
    "shard slot curve count value size law start length ids offset payload content score trained_on twin_no a.b c`d"
).split()


def make_unique_text(seed, n_words):
    """Generate a deterministic text of ``n_words`` random words, unique to ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(n_words)
    )


def documents(texts, sources=None):
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": source,
            "n_chars": len(text or ""),
        }
        for doc_id, (text, source) in enumerate(
            zip(texts, sources or ["web"] * len(texts))
        )
    ]


def make_edge_case_documents():
    """Build documents with nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    shared_passage = make_unique_text("shared", 60)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "two words",
        "a" * 9000,
        "ab " * 700,
        "nul\x00inside, emoji 😀😀, 漢字\xa0and\N{EM SPACE}odd spaces <|endoftext|> it's  \n\n done.",
        make_unique_text("long", 60_000),
        make_unique_text("left", 90) + " " + shared_passage,
        shared_passage + "\n" + make_unique_text("right", 90),
        make_unique_text("copy", 120),
        make_unique_text("copy", 120),
        make_unique_text("copy", 119) + " changed",
        make_unique_text("before", 40)
        + " "
        + make_unique_text("item", 30).upper().replace("É", "é")
        + ", "
        + make_unique_text("after", 40),
        *(make_unique_text(seed, 20 + 7 * seed) for seed in range(12)),
    ]
    duplicate_doc = documents([make_unique_text("twin", 80)])[0] | {"doc_id": 100}
    null_doc = dict.fromkeys(DOCUMENTS_SCHEMA.names)
    return [
        *documents(texts),
        duplicate_doc,
        duplicate_doc,
        duplicate_doc | {"text": make_unique_text("same id", 80), "source": None},
        null_doc,
        null_doc | {"text": make_unique_text("no id", 50)},
        null_doc | {"text": make_unique_text("no id either", 50), "lang": "de"},
        duplicate_doc
        | {
            "doc_id": -(1 << 62),
            "text": make_unique_text("negative", 50),
            "lang": None,
            "n_chars": None,
        },
    ]


def make_edge_case_pages():
    large_html = f"<html lang=en><p>{make_unique_text('page', 400)}</p>"
    small_html = "<p>small</p>"
    rows = [
        (1, "https://a.example.com/1", large_html),
        (7, "https://a.example.com/spaces and\r\nbreaks/é", large_html),
        (7, "https://a.example.com/spaces and\r\nbreaks/é", large_html),
        (3, None, large_html),
        (None, "http://[broken", large_html),
        (4, "", small_html),
        (5, "https://b.example.com", small_html),
        (6, "https://b.example.com", None),
        (8, "https://b.example.com", ""),
        (
            9,
            "https://b.example.com/long",
            "WARC/1.1\r\n\r\n<script>" + make_unique_text("long page", 300_000),
        ),
        (None, None, None),
    ]
    return [dict(zip(PAGES_SCHEMA.names, row)) for row in rows]


def make_edge_case_benchmark():
    rows = [
        (10, make_unique_text("item", 30)),
        (9, make_unique_text("item", 12)),
        (9, make_unique_text("item", 12)),
        (3, "Two, words!"),
        (4, None),
    ]
    return [
        dict(zip(BENCHMARK_SCHEMA.names, row))
        for row in [*rows, (5, "..."), (None, "one")]
    ]


def table(rows, schema=DOCUMENTS_SCHEMA, clashing=False):
    arrow_table = pa.Table.from_pylist(rows, schema)
    for name in CONFLICTING_COLUMNS if clashing else []:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(rows), pa.string())
        )
    return arrow_table


def write_tables(data_dir, docs, pages, benchmark):
    tables = {
        "documents": (docs, DOCUMENTS_SCHEMA),
        "pages": (pages, PAGES_SCHEMA),
        "benchmark": (benchmark, BENCHMARK_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(table(rows, schema, clashing=True), data_dir / f"{name}.parquet")
    return str(data_dir)
