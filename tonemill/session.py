"""SparkSession setup and configuration helpers."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tonemill.sources.folders import Folder
from tonemill.sources.scratch import new_scratch_path

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Training runs many small, similar queries, so cache generated code and reduce plan-building overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For queries with predetermined partitioning, where adaptive query execution would only add latency.
FIXED_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

_shipped_app_ids: set[str] = set()


def create_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs; ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tonemill").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> AbstractContextManager:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    return changed_settings(
        spark,
        {key: settings[key] for key in settings if spark.conf.get(key, None) is None},
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for large jobs: the greater of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        archive_name = f"tonemill-{uuid.uuid4().hex}.zip"
        spark.sparkContext.addPyFile(folder.write_file(archive_name, buffer.getvalue()))
    _shipped_app_ids.add(app_id)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fixed-size tokenizer or model and ship the package code that uses it."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)
