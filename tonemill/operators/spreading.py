"""Repartitioning of small inputs to use all available cores."""

from pyspark.sql import DataFrame

# Target row group size of Parquet writers. A scan cannot split a row group across tasks.
ROW_GROUP_BYTES = 128 << 20


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input before expensive per-row work, such as tokenization.

    An input estimated at less than one row group per core is hash-partitioned by ``key`` into one
    partition per core. Larger inputs are returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    return (
        df
        if estimated_bytes >= parallelism * ROW_GROUP_BYTES
        else df.repartition(parallelism, key)
    )


def has_file_per_core(df: DataFrame) -> bool:
    """Return whether there are enough input files for the scan to use every core, regardless of file size."""
    return len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism
