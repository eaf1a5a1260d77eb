"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

WARC members are stored uncompressed, so every record has a fixed byte range in its package.
The ZIP central directory locates the members, the CDXJ indexes locate the records, and tasks fetch
only those ranges. Many tasks can read one large package in parallel, and reading a subset of
its records does not require a full scan.
"""

import itertools
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonemill.llm import warc_records, zip_directory
from tonemill.llm.batches import mark_run_starts
from tonemill.session import ship_package, get_task_count
from tonemill.sources.folders import resolve_worker_filesystem

INDEX_EXTENSIONS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Records starting in the same block of a package go to one task, which coalesces reads across gaps up to the limit.
STRETCH_BYTES, MAX_GAP_BYTES = 1 << 20, 1 << 16
ENTRIES_PER_BATCH = 1 << 16

INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
# Maps WARC headers to output column names.
HEADER_COLUMNS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-target-uri": "url",
    "warc-date": "date",
    "warc-refers-to": "refers_to_record",
    "warc-page-id": "page_id",
}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_COLUMNS.values(), pa.string()) | {"payload": pa.binary()}
)


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """List a folder's package paths in a ``package`` column, without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.selectExpr("path AS package")


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return the ``package``, ``url``, byte ``offset`` and ``length`` of each indexed record.

    If a package is corrupt, has no index or contains a compressed WARC member, the job fails with an
    error naming the package. Nothing is silently skipped.
    """
    spark = packages_df.sparkSession
    ship_package(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in itertools.chain.from_iterable(
            batch["package"].to_pylist() for batch in batches
        ):
            entries = _iter_index_entries(uri)
            while entry_batch := list(itertools.islice(entries, ENTRIES_PER_BATCH)):
                yield pa.record_batch(
                    list(zip(*entry_batch)), schema=INDEX_ENTRY_SCHEMA
                )

    return (
        packages_df.select("package")
        .repartition(get_task_count(spark))
        .mapInArrow(read_partition, from_arrow_schema(INDEX_ENTRY_SCHEMA))
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the main headers and ``payload`` of the record at each index entry."""
    ship_package(index_df.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            offsets = batch["offset"].to_numpy()
            lengths = batch["length"].to_numpy()
            is_range_start = mark_run_starts(
                batch["package"].dictionary_encode().indices.to_numpy(),
                offsets // STRETCH_BYTES,
            )
            is_range_start[1:] |= offsets[1:] - (offsets + lengths)[:-1] > MAX_GAP_BYTES
            for indices in np.split(
                np.arange(len(batch)), np.flatnonzero(is_range_start)[1:]
            ):
                yield _fetch_records(
                    batch["package"][indices[0]].as_py(),
                    offsets[indices],
                    offsets[indices] + lengths[indices],
                )

    partitioned_df = index_df.select("package", "offset", "length").repartition(
        get_task_count(index_df.sparkSession),
        "package",
        F.expr(f"offset DIV {STRETCH_BYTES}"),
    )
    return partitioned_df.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


@contextmanager
def _open_package(uri: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_worker_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"cannot read {uri}: {error}") from error


def _iter_index_entries(uri: str) -> Iterator[tuple[str, str, int, int]]:
    with _open_package(uri) as file:
        members = zip_directory.read_directory(file)
        index_members = [
            member for member in members if member.name.endswith(INDEX_EXTENSIONS)
        ]
        if not index_members:
            raise ValueError("it has no index")
        warc_ranges = {
            posixpath.basename(member.name): (
                zip_directory.read_data_offset(file, member),
                member.stored_bytes,
            )
            for member in members
            if member.name.endswith((".warc", ".warc.gz"))
            and member.method == zip_directory.STORED
        }
        for index_member in index_members:
            chunks = zip_directory.read_member(file, index_member)
            for line in _iter_entry_lines(
                _decompress_gzip_members(chunks)
                if index_member.name.endswith(".gz")
                else chunks
            ):
                url, filename, offset, length = warc_records.parse_index_line(line)
                member_offset, member_size = warc_ranges.get(
                    posixpath.basename(filename), (0, 0)
                )
                if not 0 <= offset < offset + length <= member_size:
                    raise ValueError(
                        f"{filename} is missing, compressed or shorter than the index says"
                    )
                yield uri, url, member_offset + offset, length


def _decompress_gzip_members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress concatenated gzip members."""
    decompressor = zlib.decompressobj(warc_records.GZIP_FORMAT)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(warc_records.GZIP_FORMAT)


def _iter_entry_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the lines of an index, skipping blank lines and ``!`` metadata lines."""
    partial_line = b""
    for chunk in itertools.chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def _fetch_records(uri: str, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Fetch nearby records with a single range request."""
    with _open_package(uri) as file:
        content = file.read_at(ends.max() - starts[0], starts[0])
        records = []
        for start, end in zip(
            (starts - starts[0]).tolist(), (ends - starts[0]).tolist()
        ):
            headers, payload = warc_records.parse_record(content[start:end])
            records.append((*map(headers.get, HEADER_COLUMNS), payload))
    return pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)
