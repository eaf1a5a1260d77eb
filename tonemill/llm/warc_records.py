"""Format and parse individual WARC 1.1 records and their CDXJ index lines."""

import json
import zlib
from collections.abc import Mapping
from urllib.parse import urlsplit

LINE_END, BLANK_LINE = b"\r\n", b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Null headers are omitted."""
    lines = [
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    ]
    raw_header = LINE_END.join(
        [b"WARC/1.1", *lines, b"Content-Length: %d" % len(block)]
    )
    return zlib.compress(
        raw_header + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, GZIP_FORMAT
    )


def parse_record(raw_record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers, with lowercased names, and its raw payload."""
    content = (
        zlib.decompress(raw_record, GZIP_FORMAT)
        if raw_record.startswith(GZIP_MAGIC)
        else raw_record
    )
    raw_header, _, body = content.partition(BLANK_LINE)
    version, *lines = (
        raw_header.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/") and length.isdecimal() and int(length) <= len(body)
    ):
        raise ValueError("the index points at something other than a whole WARC record")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(BLANK_LINE)[2] if is_http else block


def format_index_line(
    url: str, timestamp: str, filename: str, offset: int, length: int
) -> bytes:
    """Format a CDXJ line with a SURT-style key, which sorts by reversed hostname and then by path."""
    try:
        parts = urlsplit(url.lower())
        key = (
            ",".join(reversed((parts.hostname or "").split(".")))
            + ")"
            + (parts.path or "/")
        )
    except ValueError:
        key = url
    fields = {"url": url, "filename": filename, "offset": offset, "length": length}
    return f"{key} {timestamp} {json.dumps(fields)}\n".encode()


def parse_index_line(line: bytes) -> tuple[str | None, str, int, int]:
    """Parse a CDXJ line into the record's URL, filename, offset and length."""
    fields = json.loads(line[line.index(b" {") :])
    return (
        fields.get("url"),
        fields["filename"],
        int(fields["offset"]),
        int(fields["length"]),
    )
