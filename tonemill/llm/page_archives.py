"""Write and read web pages as WARC records in ZIP packages.

A package follows the WACZ layout: one uncompressed ZIP member of gzipped records, a sorted CDXJ
index and a manifest. Payloads shared by several pages are deduplicated.
"""

import hashlib
import itertools
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonemill.llm import warc_records
from tonemill.llm.archive_reader import read_index, read_records
from tonemill.llm.batches import split_batches_by_bytes
from tonemill.llm.frames import Workspace, repartition_if_small, materialize
from tonemill.session import get_task_count
from tonemill.sources.folders import resolve_worker_filesystem
from tonemill.sources.versions import Version, VersionedFolder

MIN_REVISIT_BYTES = 1000
# Roll over to a new package at either limit. The record limit bounds the index, which is sorted in memory.
PACKAGE_BYTES, PACKAGE_RECORDS = 1 << 30, 1 << 18
WARC_NAME = "data.warc.gz"
INDEX_PATH = "indexes/index.cdxj"
MANIFEST_PATH = "datapackage.json"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_page_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
    fetched_at: datetime | None = None,
) -> Version:
    """Write one WARC record per ``(page_id, url, html)`` row, with the UTF-8 html as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets a
    response record and the others get revisit records. A null html becomes an empty payload, and a null url
    becomes ``about:blank``. Revisits never refer to a page with a null id. Duplicate rows each get a record.
    Each task attempt writes its own packages, and only those listed in the ``packages`` table are read.
    """
    spark = pages.sparkSession
    fetch_time = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    df = repartition_if_small(
        pages.select("page_id", "url", "html"), "page_id"
    ).selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    # Salt the join key: identical payloads compress so well in a shuffle that Spark would not detect the skew.
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(4 * get_task_count(spark)))
    df = df.withColumns({"content": F.unhex(F.sha2("payload", 256)), "salt": salt})
    with VersionedFolder(spark, path).replace() as version, Workspace(
        spark, "warc"
    ) as workspace:
        folder_uri = version.folder.uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            page_iter = itertools.chain.from_iterable(
                batch.to_pylist()
                for batch in split_batches_by_bytes(batches, "payload")
            )
            for first_page in page_iter:
                name = f"pages-{uuid.uuid4().hex}.wacz"
                n_records = _write_package(
                    f"{folder_uri}/{name}",
                    itertools.chain([first_page], page_iter),
                    fetch_time,
                    package_bytes,
                )
                yield pa.record_batch({"name": [name], "n_records": [n_records]})

        content_window = Window.partitionBy("content")
        originals = (
            df.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("content", "salt")
            .agg(F.max("page_id").alias("last_id"), F.count("*").alias("n_salted"))
            .withColumns(
                {
                    "original_id": F.max("last_id").over(content_window),
                    "n": F.sum("n_salted").over(content_window),
                }
            )
            .filter("n > 1")
            .select("content", "salt", "original_id")
        )
        with_original_id = df.join(
            workspace.keep(originals), ["content", "salt"], "left"
        ).drop("salt")
        version.write(
            "packages",
            with_original_id.mapInArrow(write_partition, "name string, n_records long"),
        )
    return version


def read_page_archives(
    spark: SparkSession, path: str, **payload_exprs: Column
) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``html`` for each archived page.

    A revisit resolves to its response's payload, with that page's id in ``refers_to``. Pass named expressions
    over the ``payload`` column to select them instead of ``html``, which avoids shuffling the payloads.
    """
    version = VersionedFolder(spark, path).current()
    packages = version.read("packages").select(
        F.concat(F.lit(f"{version.folder.uri}/"), "name").alias("package")
    )
    payload_exprs = payload_exprs or {"html": F.col("payload").cast("string")}
    records = read_records(read_index(packages)).select(
        F.col("page_id").cast("long"),
        "url",
        "record_type",
        F.coalesce("refers_to_record", "record_id").alias("source_id"),
        *(expr.alias(name) for name, expr in payload_exprs.items()),
    )
    records = materialize(records, "warc-records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(*payload_exprs)
    sources = (
        responses.join(
            revisits.select("source_id").distinct(), "source_id", "left_semi"
        )
        .dropDuplicates(["source_id"])
        .select("source_id", F.col("page_id").alias("refers_to"), *payload_exprs)
    )
    resolved = revisits.join(materialize(sources, "warc-sources"), "source_id", "left")
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", *payload_exprs)


def _write_package(
    uri: str, pages: Iterable[dict], fetch_time: datetime, package_bytes: int
) -> int:
    """Stream pages into a new package until it is full, and return the number of records written."""
    filesystem, path = resolve_worker_filesystem(uri)
    warc_date = f"{fetch_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{fetch_time:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with filesystem.open_output_stream(
        path, buffer_size=1 << 20
    ) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as member:
            for page in itertools.islice(pages, PACKAGE_RECORDS):
                url = quote(page["url"], URL_SAFE_CHARS)
                record = _record(page, url, warc_date)
                member.write(record)
                checksum.update(record)
                index_lines.append(
                    warc_records.format_index_line(
                        url, timestamp, WARC_NAME, size, len(record)
                    )
                )
                size += len(record)
                if size >= package_bytes:
                    break
        index = b"".join(sorted(index_lines))
        package.writestr(INDEX_PATH, index, zipfile.ZIP_DEFLATED)
        resources = [
            {
                "path": f"archive/{WARC_NAME}",
                "bytes": size,
                "hash": f"sha256:{checksum.hexdigest()}",
            },
            {
                "path": INDEX_PATH,
                "bytes": len(index),
                "hash": f"sha256:{hashlib.sha256(index).hexdigest()}",
            },
        ]
        package.writestr(
            MANIFEST_PATH,
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _record(page: dict, url: str, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.UUID(bytes=page['content'][:16]), str(page_id))}>"

    payload = page["payload"]
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Refers-To": make_record_id(page["original_id"]) if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_records.format_record(
        headers, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )
