"""Deduplication and top-k selection. Each task reduces its rows before the shuffle to avoid skew."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest values of the ``order_by`` expressions for each key."""
    value_cols_sql = ", ".join(name for name in df.columns if name not in keys)
    latest_row = F.expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS _winner"
    )
    return df.groupBy(*keys).agg(latest_row).selectExpr(*keys, "_winner.*")


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates from a batch or streaming DataFrame. Rows with equal ``keys`` must be identical."""
    if not df.isStreaming:
        return df.distinct()

    # Streaming state holds only the keys, but Spark would still shuffle every duplicate of a hot key.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_arrow_batches, df.schema).dropDuplicates(
        list(keys)
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {k}")


def take_first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in a single partition, with a 0-based ``idx`` as the first column."""
    idx = F.expr(f"row_number() OVER (ORDER BY {', '.join(order_by)}) - 1L AS idx")
    return df.orderBy(*order_by).limit(n).select(idx, "*")
