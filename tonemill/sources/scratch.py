"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonemill.sources.folders import OwnedFolder

_application_folders: dict[tuple[str, str], str] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tonemill-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors and deleted when the application exits."""
    root = get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = OwnedFolder(spark, f"{root}/tonemill-{uuid.uuid4().hex}")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.uri
    return f"{_application_folders[cache_key]}/{label}-{uuid.uuid4().hex[:12]}"


def stage(
    df: DataFrame, label: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage and read it back.

    Unlike a cache, the result survives executor loss. Downstream steps benefit from column pruning,
    and Spark plans their joins using the table's actual size. ``options`` are passed to the writer.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
