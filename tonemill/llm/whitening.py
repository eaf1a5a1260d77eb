"""PCA whitening: project embeddings onto their leading principal components, scaled to unit variance.

The deduplicated vectors are materialized once, in blocks. Each bidiagonalisation step (see ``lanczos``)
is one shuffle-free pass over those blocks, in which each task centres its rows, multiplies them, and
returns one vector of the embedding dimension. The covariance matrix of the embeddings is never built.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonemill.llm.frames import Workspace, columns_except
from tonemill.llm.lanczos import compute_truncated_svd
from tonemill.llm.vectors import VectorFormat, from_bytes, scatter, serialize_arrays
from tonemill.models.arrays import to_lists
from tonemill.operators.vector_sums import SLICE_SCHEMA, add_up, to_slices
from tonemill.session import share
from tonemill.sources.versions import VersionedFolder

# Sized so that a block stays in the CPU cache between its two matrix-vector products.
VALUES_PER_BLOCK = 1 << 17
# Minimum number of values per partition, since every pass launches one task per stored partition.
MIN_PART_NUMBERS = 1 << 22
COMPONENTS_TABLE = "components"


@dataclass(frozen=True)
class ShiftedMean:
    """The mean of ``n`` vectors, stored as one of them (``origin``) and the sum of all differences from it.

    Centring in these two steps avoids precision loss when all vectors share a large offset.
    """

    n: int
    origin: np.ndarray
    differences: np.ndarray

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        centred = matrix - self.origin
        centred -= self.differences / max(self.n, 1)
        return centred


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening transform.

    ``components`` holds unit row vectors in descending order of variance, ``deviations`` the standard
    deviation along each, and ``explained`` the explained variance ratios. ``identity_error`` is the
    largest absolute entry of the training vectors' whitened covariance minus the identity.
    """

    form: VectorFormat
    centre: ShiftedMean
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``whitened`` column with one value per component, or null if ``embedding`` is invalid."""
        shared_model = share(df.sparkSession, self)

        @F.arrow_udf("array<double>")
        def whiten(embeddings: pa.Array) -> pa.Array:
            model = shared_model.value
            is_valid, matrix = model.form.sound(embeddings)
            return scatter(
                to_lists(model.centre(matrix) @ model.components.T / model.deviations),
                is_valid,
            )

        return df.select(
            *columns_except(df, ["whitened"]), whiten("embedding").alias("whitened")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with one row per component, so new vectors can be projected into the same space."""
        columns = {
            "component": np.arange(len(self.components)) + 1,
            "direction": to_lists(self.components),
        }
        VersionedFolder(spark, path).save(
            {
                COMPONENTS_TABLE: pa.table(
                    columns
                    | {"deviation": self.deviations, "explained": self.explained}
                )
            },
            form=[self.form.width, np.dtype(self.form.dtype).name, self.form.n_vectors],
            centre=[
                self.centre.n,
                self.centre.origin.tolist(),
                self.centre.differences.tolist(),
            ],
            identity_error=self.identity_error,
        )


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load the latest model saved at ``path``, with no loss of precision."""
    version = VersionedFolder(spark, path).current()
    (width, dtype, n_vectors), (n, *mean) = version.info["form"], version.info["centre"]
    table = version.read(COMPONENTS_TABLE).toArrow().sort_by("component")
    return Whitening(
        VectorFormat(width, np.dtype(dtype).type, n_vectors),
        ShiftedMean(n, *np.array(mean)),
        np.reshape(table["direction"].to_pylist(), (len(table), width)),
        table["deviation"].to_numpy(),
        table["explained"].to_numpy(),
        version.info["identity_error"],
    )


def fit_whitening(df: DataFrame, n_components: int = 16) -> Whitening:
    """Fit a whitening transform on the distinct ``embedding`` values, so duplicates do not bias the components.

    Uses population variance (divisor n) and ignores invalid vectors. Zero-variance directions are dropped,
    so there may be fewer than ``n_components`` components, and none for fewer than two distinct vectors.
    Components with equal variance form an arbitrary orthonormal basis of their subspace. Signs are chosen
    so that each component's largest-magnitude entry is positive.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    form = VectorFormat.of(df)
    with Workspace(df.sparkSession, "whitening") as workspace:
        matrix = _StoredMatrix(
            form.pack(df.select("embedding")).distinct(), form, workspace
        )
        centre = matrix.centre()
        total_sum_squares = matrix.total(
            lambda block: np.square(centre(block)).sum(), 1
        )[0]
        if total_sum_squares == 0:
            return Whitening(
                form, centre, np.empty((0, form.width)), np.empty(0), np.empty(0), 0.0
            )

        def compute_products(weights: np.ndarray) -> tuple[float, np.ndarray]:
            def compute_block_products(block: np.ndarray) -> np.ndarray:
                centred = centre(block)
                left = centred @ weights
                return np.append(left @ left, left @ centred)

            sums = matrix.total(compute_block_products, 1 + form.width)
            return sums[0], sums[1:]

        sum_squares, components = compute_truncated_svd(
            compute_products, form.width, total_sum_squares, n_components
        )
        components *= np.sign(
            components.max(axis=1) + components.min(axis=1) + np.finfo(float).tiny
        )[:, None]
        projection = components.T / np.sqrt(sum_squares)

        def compute_block_covariance(block: np.ndarray) -> np.ndarray:
            projected = centre(block) @ projection
            return projected.T @ projected

        identity_error = np.abs(
            matrix.total(compute_block_covariance, len(sum_squares) ** 2)
            - np.eye(len(sum_squares)).ravel()
        ).max()
    return Whitening(
        form,
        centre,
        components,
        np.sqrt(sum_squares / centre.n),
        sum_squares / total_sum_squares,
        float(identity_error),
    )


class _StoredMatrix:
    """Vectors materialized to shared storage as row blocks, for reuse across many passes."""

    def __init__(self, packed_df: DataFrame, form: VectorFormat, workspace: Workspace):
        rows_per_block = max(VALUES_PER_BLOCK // form.width, 1)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), rows_per_block):
                    block = form.unpack(batch["vector"].slice(start, rows_per_block))
                    yield pa.record_batch(
                        {"block": [serialize_arrays(*_compact_block(block))]}
                    )

        n_partitions = 1 + form.n_vectors * form.width // MIN_PART_NUMBERS
        self._blocks = workspace.keep(
            packed_df.coalesce(n_partitions).mapInArrow(build_blocks, "block binary")
        )
        self._n_tasks = self._blocks.rdd.getNumPartitions()
        self._width = form.width

    def centre(self) -> ShiftedMean:
        sample = self._blocks.limit(1).toArrow()["block"]
        origin = sum(from_bytes(sample[0]))[0] if len(sample) else np.zeros(self._width)
        sums = self.total(
            lambda block: np.append(len(block), (block - origin).sum(axis=0)),
            1 + self._width,
        )
        return ShiftedMean(int(sums[0]), origin, sums[1:])

    def total(
        self, block_fn: Callable[[np.ndarray], np.ndarray], length: int
    ) -> np.ndarray:
        """Apply ``block_fn``, which returns ``length`` values, to every block and sum the results element-wise."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                sum(from_bytes(value)) for batch in batches for value in batch["block"]
            )
            partial_sum = sum(
                (np.ravel(block_fn(block)) for block in blocks), np.zeros(length)
            )
            yield from to_slices(TaskContext.get().partitionId(), partial_sum)

        return add_up(
            self._blocks.mapInArrow(sum_partition, from_arrow_schema(SLICE_SCHEMA)),
            self._n_tasks,
            length,
        )


def _compact_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a block as a base row plus a matrix of deltas, using the narrowest lossless dtype."""
    zeros = np.zeros(block.shape[1])
    with np.errstate(invalid="ignore", over="ignore"):
        for base, dtype in (
            (block[0], np.int8),
            (block[0], np.int16),
            (zeros, np.float32),
        ):
            deltas = (block - base).astype(dtype)
            if np.array_equal(base + deltas, block):
                return base, deltas
    return zeros, block
