"""Incrementally loaded Parquet tables. Each load writes only its own rows and is safe to replay."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.operators.selection import get_latest_per_key
from tonemill.sources.folders import Folder, OwnedFolder
from tonemill.sources.versions import Version, VersionedFolder

ROWS = "rows"
LOAD_COLUMN = "load_no"

# Once a read has to merge this many open loads, they are compacted into one.
MAX_OPEN_LOADS = 8
# Rewriting a load this small costs less than opening it on every read.
SMALL_LOAD_BYTES = 4 << 20
# A long-running job deletes its own superseded loads after this many writes, when no reader still needs them.
RETAINED_WRITES = 4 * MAX_OPEN_LOADS
PART = "part"
# The single bucket of an unpartitioned table.
ALL_ROWS_PREDICATE = "true"

# Maps each bucket or partition directory name to its load numbers, oldest first.
LoadsByBucket = dict[str, list[int]]


def filter_latest_loads(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, keep the rows from the latest load that contains it."""
    return df.join(
        df.groupBy(*keys).agg(F.max(LOAD_COLUMN).alias(LOAD_COLUMN)),
        [*keys, LOAD_COLUMN],
        "left_semi",
    )


def count_settled_loads(sizes: Sequence[int]) -> int:
    """Count the leading *settled* loads, given all sizes in bytes, oldest first. The rest are *open*.

    A load stays settled (exempt from compaction) while it exceeds both ``SMALL_LOAD_BYTES`` and all later
    loads combined. Compaction therefore doubles the size of the load containing a row, so write and read
    amplification both grow only logarithmically with table size.
    """
    is_open = (
        size <= max(sum(sizes[index + 1 :]), SMALL_LOAD_BYTES)
        for index, size in enumerate(sizes)
    )
    return [*is_open, True].index(True)


def plan_compaction(
    versions: VersionedFolder, loads: LoadsByBucket, affected_buckets: Iterable[str]
) -> tuple[LoadsByBucket, LoadsByBucket]:
    """Return the settled and open loads of the ``affected_buckets`` that need compaction."""
    settled, to_compact = {}, {}
    for bucket in (
        bucket for bucket in affected_buckets if len(loads[bucket]) >= MAX_OPEN_LOADS
    ):
        subpath = ROWS if bucket == ALL_ROWS_PREDICATE else f"{ROWS}/{bucket}"
        folders = [
            Folder(versions.folder.spark, f"{versions.path_of(number)}/{subpath}")
            for number in loads[bucket]
        ]
        n_settled = count_settled_loads([folder.n_bytes() for folder in folders])
        if len(folders) - n_settled >= MAX_OPEN_LOADS:
            settled[bucket], to_compact[bucket] = (
                loads[bucket][:n_settled],
                loads[bucket][n_settled:],
            )
    return settled, to_compact


class WriteTracker:
    """Tracks one writer's versions and deletes those left unreferenced for ``RETAINED_WRITES`` writes."""

    def __init__(self):
        self._folders: dict[int, OwnedFolder] = {}
        self._last_needed: dict[int, int] = {}

    def record(self, version: Version, live_versions: Iterable[int]) -> None:
        """Record a commit and the version numbers the table still references, then delete expired versions."""
        self._folders[version.number] = version.folder
        self._last_needed |= dict.fromkeys(
            self._folders.keys() & {version.number, *live_versions}, version.number
        )
        for number in [
            number
            for number, last_needed in self._last_needed.items()
            if last_needed + RETAINED_WRITES <= version.number
        ]:
            del self._last_needed[number]
            self._folders.pop(number).remove()


class AppendTable:
    """An append-only table. Loads must arrive in load number order, and replayed loads are ignored.

    Whenever ``MAX_OPEN_LOADS`` directories of one generation accumulate, they are compacted into one of
    the next generation. Read and write amplification grow only logarithmically.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.versions = VersionedFolder(spark, path)
        self._own = WriteTracker()

    def append(self, df: DataFrame, load_no: int) -> None:
        snapshot = self.versions.latest()
        if snapshot and snapshot.info["last_load"] >= load_no:
            return
        loads = self._write(df, snapshot.info["loads"] if snapshot else [], 0, load_no)
        while len(loads) >= MAX_OPEN_LOADS and loads[-MAX_OPEN_LOADS][1] == (
            generation := loads[-1][1]
        ):
            existing_loads = loads[:-MAX_OPEN_LOADS]
            to_compact = loads[-MAX_OPEN_LOADS:]
            loads = self._write(
                self._rows_of(to_compact), existing_loads, generation + 1, load_no
            )

    def read(self) -> DataFrame:
        snapshot = self.versions.latest()
        return (
            self._rows_of(snapshot.info["loads"])
            if snapshot
            else self.spark.createDataFrame([], self.schema)
        )

    def _rows_of(self, loads: list) -> DataFrame:
        paths = [f"{self.versions.path_of(number)}/{ROWS}" for number, _ in loads]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(
        self, df: DataFrame, existing_loads: list, generation: int, load_no: int
    ) -> list:
        """Write ``df`` after ``existing_loads`` and return the version number and generation of every load."""
        with self.versions.replace(last_load=load_no) as version:
            version.write(ROWS, df)
            loads = version.info["loads"] = [
                *existing_loads,
                (version.number, generation),
            ]
        self._own.record(version, (number for number, _ in loads))
        return loads


class GroupTable:
    """A table in which each load replaces all existing rows for its keys and leaves other keys unchanged.

    The first ``partition_by`` column, if any, must be an integer key column. Each value defines a *bucket*
    that is compacted independently, so a load never rewrites an unaffected bucket. Within a
    bucket, only the open loads are compacted; see ``count_settled_loads``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.keys = list(keys)
        self.partition_by = partition_by
        self._own = WriteTracker()

    def upsert(self, data: DataFrame | pa.Table) -> DataFrame:
        """Upsert a load and return its rows as written. Arrow tables are written without a Spark job."""
        snapshot = self.versions.latest()
        version = self._write(data, snapshot.info["buckets"] if snapshot else {})
        buckets = version.info["buckets"]
        affected_buckets = [
            bucket for bucket, loads in buckets.items() if version.number in loads
        ]
        settled, to_compact = plan_compaction(self.versions, buckets, affected_buckets)
        if to_compact:
            self._write(
                self._fold(version, to_compact, leaves_older=any(settled.values())),
                buckets | settled,
            )
        return version.read(ROWS).drop(LOAD_COLUMN)

    def read(self) -> DataFrame:
        """Read the current rows. Key filters are pushed down to the files, which are sorted by key."""
        snapshot = self.versions.current()
        return self._read(snapshot, snapshot.info["buckets"])

    def _fold(
        self, snapshot: Version, to_compact: LoadsByBucket, leaves_older: bool
    ) -> DataFrame:
        return self._read(snapshot, to_compact)

    def _read(self, snapshot: Version, buckets: LoadsByBucket) -> DataFrame:
        schema = snapshot.schema(ROWS)
        all_buckets = snapshot.info["buckets"]
        load_dfs = []
        for number in snapshot.info["loads"]:
            if predicates := [
                bucket for bucket in buckets if number in buckets[bucket]
            ]:
                load_df = self.spark.read.schema(schema).parquet(
                    f"{self.versions.path_of(number)}/{ROWS}"
                )
                load_dfs.append(
                    load_df
                    if len(predicates) == len(all_buckets)
                    else load_df.filter(" OR ".join(predicates))
                )
        df = reduce(
            DataFrame.unionByName, load_dfs or [self.spark.createDataFrame([], schema)]
        )
        if len(load_dfs) > 1:
            df = self._resolve(df)
        return df.selectExpr(*(name for name in schema.names if name != LOAD_COLUMN))

    def _write(
        self, data: DataFrame | pa.Table, existing_loads: LoadsByBucket
    ) -> Version:
        """Write a load on top of ``existing_loads``. A bucket's directory name doubles as its filter predicate."""
        with self.versions.replace() as version:
            if isinstance(data, pa.Table):
                load = data.append_column(
                    LOAD_COLUMN,
                    pa.repeat(pa.scalar(version.number, pa.int32()), len(data)),
                )
            else:
                load = data.sortWithinPartitions(*self.keys).selectExpr(
                    "*", f"{version.number} AS {LOAD_COLUMN}"
                )
            version.write(ROWS, load, self.partition_by)
            affected_buckets = [ALL_ROWS_PREDICATE]
            if self.partition_by:
                affected_buckets = [
                    name for name in version.folder.child(ROWS).names() if "=" in name
                ]
            buckets = existing_loads | {
                bucket: [*existing_loads.get(bucket, []), version.number]
                for bucket in affected_buckets
            }
            version.info |= {
                "buckets": buckets,
                "loads": sorted(set().union(*buckets.values())),
            }
        self._own.record(version, version.info["loads"])
        return version

    def _resolve(self, df: DataFrame) -> DataFrame:
        return filter_latest_loads(df, self.keys)


class KeyedTable(GroupTable):
    """A table with one row per key. Keys must also be unique within each load.

    The row with the highest ``precedence`` wins regardless of arrival order, and ties go to the
    later load. A winning row that fails the ``keep`` predicate is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        keep: str = "true",
    ):
        super().__init__(spark, path, keys)
        self.precedence = precedence
        self.keep = keep

    def read(self) -> DataFrame:
        return super().read().filter(self.keep)

    def _fold(
        self, snapshot: Version, to_compact: LoadsByBucket, leaves_older: bool
    ) -> DataFrame:
        """Merge loads, retaining tombstones while an older or late-arriving row could restore a deleted key."""
        df = self._read(snapshot, to_compact)
        return df if leaves_older or self.precedence else df.filter(self.keep)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [*self.precedence, LOAD_COLUMN])


class PartitionedTable:
    """A table with one row per key whose partitions are compacted and read independently.

    The first key, such as a date, is the partition column, and the latest load wins for each key. The
    cost of a load depends on the partitions it affects, not on the size of the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.keys = list(keys)
        self._own = WriteTracker()

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert a load and return all current rows in the affected partitions."""
        snapshot = self.versions.latest()
        version, affected_partitions = self._write(
            df, snapshot.info["loads"] if snapshot else {}
        )
        loads = version.info["loads"]
        settled, to_compact = plan_compaction(self.versions, loads, affected_partitions)
        if to_compact:
            version, _ = self._write(self._read(version, to_compact), loads | settled)
        return self._read(
            version, {name: version.info["loads"][name] for name in affected_partitions}
        )

    def read(self) -> DataFrame:
        snapshot = self.versions.current()
        return self._read(snapshot, snapshot.info["loads"])

    def _read(self, snapshot: Version, loads: LoadsByBucket) -> DataFrame:
        schema = snapshot.schema(ROWS)
        paths = [
            f"{self.versions.path_of(number)}/{ROWS}/{name}"
            for name in loads
            for number in loads[name]
        ]
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.spark.createDataFrame([], schema)
        )
        return get_latest_per_key(df.drop(PART), self.keys, [LOAD_COLUMN]).drop(
            LOAD_COLUMN
        )

    def _write(
        self, df: DataFrame, existing_loads: LoadsByBucket
    ) -> tuple[Version, list[str]]:
        with self.versions.replace() as version:
            load_df = df.selectExpr(
                "*",
                f"{version.number} AS {LOAD_COLUMN}",
                f"string({self.keys[0]}) AS {PART}",
            )
            version.write(ROWS, load_df.hint("rebalance", PART), [PART])
            affected_partitions = [
                name
                for name in version.folder.child(ROWS).names()
                if name.startswith(f"{PART}=")
            ]
            updated_loads = {
                name: [*existing_loads.get(name, []), version.number]
                for name in affected_partitions
            }
            loads = version.info["loads"] = existing_loads | updated_loads
        self._own.record(
            version, (number for numbers in loads.values() for number in numbers)
        )
        return version, affected_partitions
