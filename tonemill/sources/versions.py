"""Versioned output directories with atomic commits.

Each write goes to a new numbered subdirectory and is committed by writing its manifest. Readers
therefore never see partial output, and a failed rerun leaves the previous version in place. Cleanup of
superseded versions is left to the storage retention policy. Each directory supports one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tonemill.session import use_default_settings
from tonemill.sources.folders import Folder, OwnedFolder

MANIFEST_FILE = "_manifest.json"
LOCAL_PART_BYTES = 64 << 20
# A task that writes to only a few partitions keeps a file open for each instead of sorting all its rows.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class TableReference(NamedTuple):
    """A reference to an existing table, which another version can include without copying the data."""

    uri: str
    schema: dict


TableData = DataFrame | pa.Table | TableReference


@dataclass
class Version:
    """One version of an output: named Parquet tables and their metadata."""

    folder: Folder
    number: int
    info: dict = field(default_factory=dict)
    schemas: dict = field(default_factory=dict)
    # Paths of linked tables, relative to ``folder`` so that the whole store can be moved.
    links: dict = field(default_factory=dict)

    def write(
        self, name: str, data: TableData, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a table or link to an existing one. Arrow tables are written without a Spark job."""
        if isinstance(data, TableReference):
            self.links[name], self.schemas[name] = (
                posixpath.relpath(data.uri, self.folder.uri),
                data.schema,
            )
            return
        if isinstance(data, DataFrame):
            with use_default_settings(
                data.sparkSession, UNSORTED_WRITE_SETTINGS if partition_by else {}
            ):
                data.write.partitionBy(*partition_by).parquet(
                    f"{self.folder.uri}/{name}"
                )
            self.schemas[name] = data.schema.jsonValue()
            return
        folder = self.folder.child(name)
        rows_per_file = max(1, data.num_rows * LOCAL_PART_BYTES // max(data.nbytes, 1))
        for file_index, offset in enumerate(
            range(0, max(data.num_rows, 1), rows_per_file)
        ):
            buffer = pa.BufferOutputStream()
            pq.write_table(data.slice(offset, rows_per_file), buffer)
            folder.write_file(
                f"part-{file_index:05d}.parquet", buffer.getvalue().to_pybytes()
            )
        self.schemas[name] = from_arrow_schema(
            data.schema, prefer_timestamp_ntz=True
        ).jsonValue()

    def reserve(self, name: str, schema: StructType) -> str:
        """Register a table that the caller will write, and return its output path."""
        self.schemas[name] = schema.jsonValue()
        return f"{self.folder.uri}/{name}"

    def schema(self, name: str) -> StructType:
        if name not in self.schemas:
            raise FileNotFoundError(f"{self.folder.uri} holds no table {name!r}")
        return StructType.fromJson(self.schemas[name])

    def link(self, name: str) -> TableReference:
        uri = (
            self.folder.child(self.links[name]).uri
            if name in self.links
            else f"{self.folder.uri}/{name}"
        )
        return TableReference(uri, self.schema(name).jsonValue())

    def read(self, name: str) -> DataFrame:
        """Read a table with its original schema and column order."""
        schema = self.schema(name)
        df = self.folder.spark.read.schema(schema).parquet(self.link(name).uri)
        return df.selectExpr(
            *(f"`{column.replace('`', '``')}`" for column in schema.names)
        )


class VersionedFolder:
    """An output directory whose current content is its latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def path_of(self, number: int) -> str:
        return f"{self.folder.uri}/v{number:06d}"

    def _numbers(self) -> list[int]:
        names = self.folder.names()
        return sorted(
            int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name)
        )

    def numbered(self, number: int) -> Version | None:
        """Return the version with this number, or ``None`` if it has not been committed."""
        folder = Folder(self.folder.spark, self.path_of(number))
        return (
            Version(folder, number, **json.loads(folder.read_file(MANIFEST_FILE)))
            if folder.has_file(MANIFEST_FILE)
            else None
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(filter(None, map(self.numbered, reversed(self._numbers()))), None)

    def current(self) -> Version:
        """Return the latest committed version. Raises ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing is stored in {self.folder.uri}")
        return version

    @contextmanager
    def replace(self, **info) -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an error."""
        number = max(self._numbers(), default=0) + 1
        version = Version(
            OwnedFolder(self.folder.spark, self.path_of(number)), number, info
        )
        yield version
        manifest = {
            "info": version.info,
            "schemas": version.schemas,
            "links": version.links,
        }
        version.folder.write_file(MANIFEST_FILE, json.dumps(manifest).encode())

    def save(self, tables: dict[str, TableData], **info) -> Version:
        """Commit the given tables as a new version, replacing the current content."""
        with self.replace(**info) as version:
            for name, data in tables.items():
                version.write(name, data)
        return version
