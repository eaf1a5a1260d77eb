"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.operators.spreading import spread
from tonemill.session import use_default_settings, ship_package, get_task_count
from tonemill.sources.folders import OwnedFolder
from tonemill.sources.scratch import new_scratch_path, stage

# Replaces a null id in a row key and sorts after every real id.
NULL_ID_SENTINEL = (1 << 63) - 1
# Upstream shuffle files are no longer needed once a table has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_column(df: DataFrame, name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` not named in ``excluded`` (case-insensitive)."""
    excluded_lower = {name.lower() for name in excluded}
    return [
        get_column(df, name)
        for name in df.columns
        if name.lower() not in excluded_lower
    ]


def row_key(docs_df: DataFrame, *extra_cols: Column) -> Column:
    """Build a non-null join key that sorts by ``doc_id`` and disambiguates duplicate ids by content hash."""
    non_null_id = F.coalesce(docs_df["doc_id"].cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(
        non_null_id.alias("id"),
        F.xxhash64(docs_df["text"], *extra_cols).alias("content"),
    )


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a small table with few input files across the cores; return any other table unchanged."""
    has_few_files = (
        len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
    )
    return spread(df, key) if has_few_files else df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage for the rest of the application and clean up its shuffle files."""
    with use_default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return stage(df, label)


class Workspace:
    """Context manager that stores intermediate tables in shared storage and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str):
        ship_package(spark)
        self._folder = OwnedFolder(spark, new_scratch_path(spark, label))
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, so the result survives executor loss.

        Joins against a materialized table are planned from its actual size: Spark broadcasts it if it
        is small, and otherwise splits skewed partitions.
        """
        path = f"{self._folder.uri}/{next(self._numbers)}"
        with use_default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def growing(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that scales with the corpus.

    The table is never broadcast, regardless of its current size, so a test run on a small sample uses
    the same plan as the full job.
    """
    return df.hint("merge")


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``skewed_df`` to a lookup table with one row per ``join_key``, salting to mitigate skew.

    Each key's rows are distributed across tasks by a hash of ``salt_by``. Lookup rows are replicated only
    for the salts that occur, so rare keys add no overhead. ``skewed_df`` is read twice.
    """
    salted_df = skewed_df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_by), F.lit(4 * get_task_count(skewed_df.sparkSession))),
    )
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")
