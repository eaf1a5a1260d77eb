import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tests.helpers import assert_rows, rows, table
from tests.llm import corpora
from tonemill.llm import queries, warc_records
from tonemill.llm.archive_reader import list_packages, read_index, read_records
from tonemill.llm.page_archives import read_page_archives, write_page_archives
from tonemill.llm.zip_directory import read_directory, read_member

THIRD_PARTY_MEMBERS = {"plain.warc": bytes, "é.warc.gz": gzip.compress}


def test_pages_are_archived_as_response_or_revisit_records(spark, any_dir):
    pages = [
        (page["page_id"], (page["html"] or "").encode())
        for page in table(any_dir, "pages")
    ]
    expected = []
    for page_id, payload in pages:
        matching_ids = [
            other_id
            for other_id, content in pages
            if content == payload and other_id is not None
        ]
        original_id = (
            max(matching_ids)
            if len(payload) >= 1000 and matching_ids and max(matching_ids) != page_id
            else None
        )
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_rows(queries.archived_pages(spark, any_dir), expected)


def test_pages_round_trip_and_packages_are_readable_by_stdlib(spark, tmp_path):
    pages = corpora.make_edge_case_pages()
    write_page_archives(
        spark.createDataFrame(corpora.table(pages, corpora.PAGES_SCHEMA)),
        str(tmp_path),
        package_bytes=900,
    )
    restored_df = read_page_archives(spark, str(tmp_path)).select("page_id", "html")
    assert_rows(restored_df, [(page["page_id"], page["html"] or "") for page in pages])
    n_records = 0
    for path in tmp_path.rglob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            n_records += gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"\r\nWARC-Record-ID: "
            )
    assert n_records == len(pages)


def write_third_party_package(target, method=zipfile.ZIP_STORED, indexed=True):
    """Write a synthetic third-party package with plain and gzipped members and an optional block-gzipped index."""
    index_lines = [b"!meta 0 {}\n"]
    with zipfile.ZipFile(target, "w") as package:
        package.comment = b"a comment that holds the end signature PK\x05\x06 and some more bytes after it"
        for name, compress in THIRD_PARTY_MEMBERS.items():
            content = b""
            for i in range(3):
                url = f"http://example.com/{name}/{i}"
                header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\nContent-Length: 6\r\n\r\n"
                record = compress(f"{header}body {i}\r\n\r\n".encode())
                fields = {
                    "url": url,
                    "filename": name,
                    "offset": str(len(content)),
                    "length": str(len(record)),
                }
                index_lines.append(
                    f"com,example)/ 20240101000000 {json.dumps(fields)}\n".encode()
                )
                content += record
            package.writestr(f"archive/{name}", content, method)
        if indexed:
            package.writestr(
                "indexes/index.cdx.gz", b"".join(map(gzip.compress, index_lines))
            )


@pytest.mark.parametrize("zip64", [False, True])
def test_read_directory_matches_zipfile(zip64, monkeypatch):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 16)
    buffer = io.BytesIO()
    write_third_party_package(buffer, zipfile.ZIP_DEFLATED)
    content = buffer.getvalue()
    file = pa.BufferReader(content)
    actual = {
        member.name: b"".join(read_member(file, member))
        for member in read_directory(file)
    }
    # Strip the archive comment, since zipfile mistakes the signature in it for the end record.
    reference_zip = zipfile.ZipFile(
        io.BytesIO(content[: content.rindex(b"a comment") - 2] + b"\0\0")
    )
    assert (b"PK\x06\x06" in content) == zip64
    assert actual == {
        name: reference_zip.read(name) for name in reference_zip.namelist()
    }


def test_reads_selected_records_at_offsets_beyond_4_gib(spark, tmp_path):
    with open(tmp_path / "far away.zip", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        write_third_party_package(sparse_file)
    index_df = read_index(list_packages(spark, str(tmp_path)))
    assert [entry["offset"] > 5 << 30 for entry in rows(index_df)] == [True] * 6
    selected_df = read_records(index_df.filter("url LIKE '%/2'")).select(
        "url", "record_type", "payload"
    )
    assert_rows(
        selected_df,
        [
            (f"http://example.com/{name}/2", "resource", b"body 2")
            for name in THIRD_PARTY_MEMBERS
        ],
    )


@pytest.mark.parametrize(
    ("flaw", "complaint"),
    [
        ({"method": zipfile.ZIP_DEFLATED}, "missing, compressed"),
        ({"indexed": False}, "no index"),
    ],
)
def test_error_names_package_that_does_not_support_range_reads(
    spark, tmp_path, flaw, complaint
):
    write_third_party_package(tmp_path / "flawed.wacz", **flaw)
    with pytest.raises(Exception, match=f"flawed.wacz.*{complaint}"):
        read_index(list_packages(spark, str(tmp_path))).collect()


def test_rejects_truncated_files_and_records():
    buffer = io.BytesIO()
    write_third_party_package(buffer)
    for content in (b"", buffer.getvalue()[:-100], buffer.getvalue()[50:]):
        with pytest.raises(ValueError, match="directory"):
            read_directory(pa.BufferReader(content))
    with pytest.raises(ValueError, match="whole WARC record"):
        warc_records.parse_record(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort")
