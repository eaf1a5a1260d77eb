"""Read and write token ids as flat binary files that a trainer can memory-map.

The corpus is a single stream of token ids ordered by ``doc_id`` and stored in *parts*. Each part has
three headerless little-endian files:

- ``.tokens``: the token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``.offsets``: the uint64 start offset of each document, followed by the part's length;
- ``.docs``: the int64 document ids.

Tasks write their parts independently, so each text is encoded once. The parts table then records each
part's ``token_base`` and ``doc_base`` in the stream, computed as prefix sums of the part sizes.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    to_binary_array,
    split_batches_by_bytes,
    slice_by_weight,
)
from tonemill.llm.encoding import ENCODE_BATCH_BYTES, TextEncoder
from tonemill.llm.frames import NULL_ID_SENTINEL, materialize
from tonemill.operators.ordering import with_preceding_aggregates
from tonemill.session import share, ship_package, get_task_count
from tonemill.sources.folders import resolve_worker_filesystem
from tonemill.sources.versions import Version, VersionedFolder

TOKENS_PER_PART = 1 << 26
TOKENS_PER_BATCH = 1 << 20
WRITTEN_PARTS_SCHEMA = (
    "name string, partition_no long, part_no long, n_docs long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    tokens_per_part: int = TOKENS_PER_PART,
) -> Version:
    """Encode each document, append the end-of-document token, and write the stream under ``path``.

    A part is closed at roughly ``tokens_per_part`` tokens; documents are never split across parts. A null
    or empty text yields only the end-of-document token. Rows with a null id sort last, and rows with the
    same id are ordered by text. Each task attempt writes its own files and only those listed in the parts
    table are read, so failed or retried tasks are safe.
    """
    spark = docs.sparkSession
    shared_encoder = share(spark, encoder)
    dtype = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    with VersionedFolder(spark, path).replace(
        dtype=dtype, end_id=encoder.end_id
    ) as version:
        folder_uri = version.folder.uri

        def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded_batches = (
                (
                    batch["doc_id"].to_numpy(),
                    *shared_encoder.value.encode(batch["text"]),
                )
                for batch in split_batches_by_bytes(
                    batches, "text", min(ENCODE_BATCH_BYTES, tokens_per_part)
                )
            )
            for part_no, first_batch in enumerate(encoded_batches):
                name = f"part-{uuid.uuid4().hex}"
                sizes = _write_part(
                    f"{folder_uri}/{name}",
                    itertools.chain([first_batch], encoded_batches),
                    dtype,
                    tokens_per_part,
                )
                part_info = {
                    "name": name,
                    "partition_no": TaskContext.get().partitionId(),
                    "part_no": part_no,
                }
                yield pa.RecordBatch.from_pylist([part_info | sizes])

        sorted_docs = docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
                "doc_id"
            ),
            "text",
        )
        sorted_docs = sorted_docs.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        parts = with_preceding_aggregates(
            materialize(
                sorted_docs.mapInArrow(write_parts, WRITTEN_PARTS_SCHEMA), "token-parts"
            ),
            {"token_base": ("sum", "n_tokens"), "doc_base": ("sum", "n_docs")},
            order=["partition_no", "part_no"],
        )
        version.write("parts", parts.drop("partition_no", "part_no"))
    return version


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files at ``path`` into one row per document.

    The columns are ``doc_id``, ``position`` (document index), ``start`` (offset in the token stream),
    ``n_tokens``, and ``ids`` (token ids packed as little-endian uint32).
    """
    ship_package(spark)
    version = VersionedFolder(spark, path).current()
    folder_uri = version.folder.uri
    dtype = version.info["dtype"]

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_info in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            part = TokenPart(f"{folder_uri}/{part_info['name']}", dtype)
            for doc_slice in slice_by_weight(np.diff(part.offsets), TOKENS_PER_BATCH):
                offsets = part.offsets[doc_slice.start : doc_slice.stop + 1].astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            part.doc_ids[doc_slice],
                            mask=part.doc_ids[doc_slice] == NULL_ID_SENTINEL,
                        ),
                        "position": part_info["doc_base"]
                        + np.arange(doc_slice.start, doc_slice.stop),
                        "start": part_info["token_base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            part.tokens[offsets[0] : offsets[-1]].astype("<u4"),
                            offsets - offsets[0],
                        ),
                    }
                )

    parts = version.read("parts").repartition(get_task_count(spark))
    return parts.mapInArrow(
        read_parts, "doc_id long, position long, start long, n_tokens long, ids binary"
    )


class TokenPart:
    """Random access to one part: ``part[i]`` returns the token ids of document ``i`` without reading the others.

    Files on a mounted filesystem are memory-mapped. Files in an object store are downloaded.
    """

    def __init__(self, uri: str, dtype: str):
        self.tokens = _load_array(f"{uri}.tokens", dtype)
        self.offsets = _load_array(f"{uri}.offsets", "<u8")
        self.doc_ids = _load_array(f"{uri}.docs", "<i8")
        if len(self.offsets) != len(self.doc_ids) + 1 or self.offsets[-1] != len(
            self.tokens
        ):
            raise ValueError(f"the files of {uri} do not fit together")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[:-1][index] : self.offsets[1:][index]]


def _load_array(uri: str, dtype: str) -> np.ndarray:
    filesystem, path = resolve_worker_filesystem(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _write_part(
    uri: str, encoded_batches: Iterable[tuple], dtype: str, tokens_per_part: int
) -> dict[str, int]:
    """Write batches of ``(doc_ids, token_ids, offsets)`` to a new part until it reaches ``tokens_per_part``."""
    filesystem, path = resolve_worker_filesystem(uri)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(filesystem.open_output_stream(f"{path}.{suffix}"))
            for suffix in ("tokens", "offsets", "docs")
        )
        offsets_file.write(bytes(8))
        for doc_ids, token_ids, offsets in encoded_batches:
            tokens_file.write(token_ids.astype(dtype))
            offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
            docs_file.write(doc_ids.astype("<i8"))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids)
            if n_tokens >= tokens_per_part:
                break
    return {"n_docs": n_docs, "n_tokens": n_tokens}
