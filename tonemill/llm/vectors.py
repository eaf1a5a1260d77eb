"""Vector representation for the embedding operators: validated once, then passed around as bytes."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import FloatType, StructType

from tonemill.llm.batches import byte_view
from tonemill.models.arrays import to_matrix, to_packed
from tonemill.session import ship_package


@dataclass(frozen=True)
class VectorFormat:
    """The dimension, dtype and vector count of an ``embedding`` column."""

    width: int
    dtype: type
    n_vectors: int

    @classmethod
    def of(cls, df: DataFrame) -> VectorFormat:
        """Infer the format from ``df``. The width is the most common non-zero length, or the shortest on ties."""
        lengths = df.selectExpr("size(embedding) AS n").filter("n > 0")
        width, n_vectors = lengths.selectExpr("mode(n, true)", "count(*)").first()
        is_float32 = df.schema["embedding"].dataType.elementType == FloatType()
        return cls(width or 1, np.float32 if is_float32 else np.float64, n_vectors)

    def sound(self, embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a validity mask and a matrix of the valid embeddings, with -0.0 normalized to 0.0.

        An embedding is valid if it has exactly ``width`` values, all of them finite.
        """
        is_valid = embeddings.value_lengths().fill_null(0).to_numpy() == self.width
        matrix = (
            to_matrix(embeddings.filter(is_valid), self.width).astype(self.dtype) + 0
        )
        is_finite = np.isfinite(matrix).all(axis=1)
        is_valid[is_valid] = is_finite
        return is_valid, matrix[is_finite]

    def pack(
        self,
        df: DataFrame,
        predicate: Callable[[np.ndarray], np.ndarray] | None = None,
        keep_damaged: bool = False,
    ) -> DataFrame:
        """Replace ``embedding`` with a binary ``vector`` column whose bytes are equal if and only if the values are.

        Rows whose vector is invalid or rejected by ``predicate`` are dropped, or kept with a null vector
        if ``keep_damaged`` is set.
        """
        ship_package(df.sparkSession)
        schema = StructType(
            [field for field in df.schema if field.name != "embedding"]
        ).add("vector", "binary")

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_valid, matrix = self.sound(batch["embedding"])
                if predicate:
                    is_accepted = predicate(matrix)
                    is_valid[is_valid], matrix = is_accepted, matrix[is_accepted]
                packed = batch.drop_columns("embedding").append_column(
                    "vector", scatter(to_packed(matrix), is_valid)
                )
                yield packed if keep_damaged else packed.filter(is_valid)

        return df.mapInArrow(pack_batches, schema)

    def unpack(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode packed vectors into a float64 matrix."""
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        return (
            byte_view(vectors)[0]
            .view(self.dtype)
            .reshape(-1, self.width)
            .astype(np.float64)
        )


def scatter(values: pa.Array, is_present: np.ndarray) -> pa.Array:
    """Place ``values`` at the positions where ``is_present`` is true, and nulls elsewhere."""
    return values.take(pa.array(is_present.cumsum() - 1, mask=~is_present))


def select_exact_dtype(max_value: int) -> type:
    """Return the fastest dtype in which sums of integer products up to ``max_value`` are exact."""
    return (
        np.float32
        if max_value <= 1 << 24
        else np.float64 if max_value <= 1 << 53 else np.int64
    )


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays, including their shapes and dtypes, into a single binary value."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def from_bytes(value: pa.Scalar) -> Iterator[np.ndarray]:
    """Deserialize the arrays written by ``serialize_arrays``."""
    reader = pa.BufferReader(value.as_buffer())
    while reader.tell() < reader.size():
        yield np.lib.format.read_array(reader, allow_pickle=False)
