"""Reports for profiling a corpus before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.config import SPLITS, RunConfig
from tonemill.functions.classes import binary_label
from tonemill.models.tokenizer import Tokenizer
from tonemill.operators.batching import batch_size_sql
from tonemill.operators.splits import Split
from tonemill.operators.tokenizing import count_tokens, tokenize

# 2 ** 14 HyperLogLog registers keep the standard error of distinct counts below 1%.
SKETCH_BITS = 14
LABEL_FILTERS = {
    "positive": "label = 1",
    "negative": "label = 0",
    "unlabelled": "label IS NULL",
    "all": "true",
}


def _build_summary_rows(df: DataFrame, rows: Sequence[dict[str, str]]) -> DataFrame:
    """Build a report from global aggregates over ``df``, so empty groups still get a row."""
    structs = (
        ", ".join(f"{expr} AS {name}" for name, expr in row.items()) for row in rows
    )
    rows_sql = ", ".join(f"struct({struct})" for struct in structs)
    return df.selectExpr(f"array({rows_sql}) AS report").selectExpr("inline(report)")


def _conditional_sum_sql(value: str, condition: str) -> str:
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0L)"


def summarize_splits(posts: DataFrame, split: Split, config: RunConfig) -> DataFrame:
    """Report the row count, batch count and label balance of each split."""
    rows = [
        {
            "split": f"'{name}'",
            "n_rows": f"count_if(split = '{name}')",
            "n_positive": f"count_if(split = '{name}' AND label = 1)",
            "n_negative": f"count_if(split = '{name}' AND label = 0)",
        }
        for name in SPLITS
    ]
    batch_size = batch_size_sql(config)
    return _build_summary_rows(
        split.label(posts).withColumn("label", binary_label()), rows
    ).selectExpr(
        "split",
        "n_rows",
        f"{batch_size} AS batch_size",
        f"(n_rows + {batch_size} - 1) DIV {batch_size} AS n_batches",
        "n_positive",
        "n_negative",
        "n_rows - n_positive - n_negative AS n_unlabelled",
    )


def count_split_overlap(df: DataFrame, mlm: Split, clf: Split) -> DataFrame:
    """Count the rows shared by each pair of MLM and classifier splits."""
    rows = [
        {
            "mlm_split": f"'{mlm_split}'",
            "clf_split": f"'{clf_split}'",
            "mlm_rows": f"{mlm.sizes[mlm_split]}L",
            "clf_rows": f"{clf.sizes[clf_split]}L",
            "n_shared": f"count_if(mlm = '{mlm_split}' AND clf = '{clf_split}')",
        }
        for mlm_split in SPLITS
        for clf_split in SPLITS
    ]
    return _build_summary_rows(df.withColumns({"mlm": mlm.name, "clf": clf.name}), rows)


def compute_block_yield(
    token_counts: DataFrame, split: Split, chunk_size: int = 128
) -> DataFrame:
    """Compute the number of packed blocks and dropped tokens for each split from ``n_tokens``."""
    rows = [
        {
            "split": f"'{name}'",
            "n_docs": f"count_if(split = '{name}')",
            "n_tokens": _conditional_sum_sql("n_tokens", f"split = '{name}'"),
        }
        for name in SPLITS
    ]
    return _build_summary_rows(split.label(token_counts), rows).selectExpr(
        "*",
        f"n_tokens DIV {chunk_size} AS n_blocks",
        f"n_tokens % {chunk_size} AS n_dropped",
    )


def find_longest_texts(
    token_counts: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's maximum character and token counts, and the key of the row with the most tokens."""
    per_length = token_counts.groupBy(*by, "n_tokens").agg(
        F.expr("count(*) AS posts"),
        F.expr("max(coalesce(length(text), 0)) AS chars"),
        F.expr(f"min({key}) AS first_key"),
    )
    return per_length.groupBy(*by).agg(
        F.expr("sum(posts) AS n_posts"),
        F.expr("max(chars) AS max_chars"),
        F.expr("max(n_tokens) AS max_tokens"),
        F.expr(f"max_by(first_key, n_tokens) AS longest_{key}"),
    )


def compute_padding_costs(
    token_counts: DataFrame, lengths: Sequence[int] = (32, 64, 128, 256, 512)
) -> DataFrame:
    """Compute truncation and padding costs per sequence length, and the block count if packed instead."""
    rows = []
    for length in lengths:
        padding = _conditional_sum_sql(f"{length} - n_tokens", f"n_tokens <= {length}")
        rows.append(
            {
                "max_len": str(length),
                "n_truncated": f"count_if(n_tokens > {length})",
                "tokens_cut": _conditional_sum_sql(
                    f"n_tokens - {length}", f"n_tokens > {length}"
                ),
                "pad_tokens": padding,
                "pad_share": f"try_divide({padding}, {length} * count(*))",
                "packed_blocks": f"coalesce(sum(n_tokens), 0) DIV {length}",
            }
        )
    return _build_summary_rows(token_counts, rows)


def compute_tokens_per_word(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute tokens per word for links, mentions, contractions, uppercase words and plain words.

    Words are counted first, so that each distinct word is tokenized only once.
    """
    kind_sql = r"""CASE WHEN word RLIKE r'^(https?://|www\.)' THEN 'link'
                    WHEN startswith(word, '@') THEN 'mention'
                    WHEN contains(word, '\'') THEN 'contraction'
                    WHEN word RLIKE '[A-Z]{2}' THEN 'uppercase'
                    ELSE 'plain' END"""
    word_counts = (
        texts.selectExpr(
            r"replace(replace(replace(text, '\t', ' '), '\n', ' '), '\r', ' ') AS text"
        )
        .selectExpr("explode(split(text, ' ')) AS word")
        .filter("word != ''")
        .groupBy("word")
        .count()
        .selectExpr("count", f"{kind_sql} AS kind", "' ' || word AS text")
    )
    return (
        count_tokens(word_counts, tokenizer, name="with_start_and_end")
        .groupBy("kind")
        .agg(
            F.expr("sum(count) AS n_words"),
            F.expr("sum(count * (with_start_and_end - 2)) AS n_tokens"),
        )
        .selectExpr("*", "n_tokens / n_words AS tokens_per_word")
    )


def compute_length_quantiles(
    token_counts: DataFrame, by: str, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute exact quantiles of ``n_tokens`` per group.

    Lengths have low cardinality, so an exact histogram is as small as an approximate sketch.
    """
    return (
        token_counts.groupBy(by, "n_tokens")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {by} ORDER BY n_tokens) AS reached",
            f"sum(count) OVER (PARTITION BY {by}) AS n_posts",
        )
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .filter(
            "1000 * (reached - count) < permille * n_posts AND permille * n_posts <= 1000 * reached"
        )
        .select(by, "permille", "n_posts", "n_tokens")
    )


def profile_corpus(posts: DataFrame) -> DataFrame:
    """Report row counts and approximate distinct counts of post ids, authors and texts, per class and overall."""
    distinct_cols = {"n_ids": "ids", "n_authors": "user_name", "n_texts": "text"}
    # Hash values first because HLL sketches ignore empty strings.
    sketches = [
        F.expr(
            f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS}) AS {name}"
        )
        for name, column in distinct_cols.items()
    ]
    per_class = posts.groupBy(binary_label().alias("label")).agg(
        F.expr("count(*) AS n"), *sketches
    )
    rows = [
        {"scope": f"'{scope}'", "n_rows": _conditional_sum_sql("n", condition)}
        | {
            name: f"hll_sketch_estimate(hll_union_agg({name}) FILTER (WHERE {condition}))"
            for name in distinct_cols
        }
        for scope, condition in LABEL_FILTERS.items()
    ]
    return _build_summary_rows(per_class, rows)


def find_frequent_tokens(
    texts: DataFrame, tokenizer: Tokenizer, min_share: float = 0.001
) -> DataFrame:
    """Return counts for tokens that make up at least ``min_share`` of the total, excluding start and end ids.

    The vocabulary size bounds both per-task aggregation state and the rows in the global window, so
    exact counting costs no more than a sketch.
    """
    return (
        tokenize(texts, tokenizer)
        .selectExpr("explode(slice(input_ids, 2, size(input_ids) - 2)) AS token_code")
        .groupBy("token_code")
        .agg(
            F.expr("count(*) AS n_estimate"), F.expr("sum(count(*)) OVER () AS n_total")
        )
        .filter(f"n_estimate >= {min_share} * n_total")
    )
