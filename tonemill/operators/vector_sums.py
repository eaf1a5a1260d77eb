"""Distributed summation of one large vector per task, such as a gradient.

Vectors are split into slices and summed by tree aggregation, which bounds how many any process
receives. The tree is determined by the part numbers, which makes the sum reproducible.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonemill.session import ship_package

SLICE_SCHEMA = pa.schema(
    {"part": pa.int32(), "start": pa.int64(), "numbers": pa.binary()}
)
SLICE_LENGTH = 1 << 16
FAN_IN = 64
MAX_COLLECTED_NUMBERS = 1 << 22


def to_slices(
    part: int, vector: np.ndarray, schema: pa.Schema = SLICE_SCHEMA
) -> Iterator[pa.RecordBatch]:
    """Serialize a part's vector as one row per slice. Any extra columns in ``schema`` are null."""
    for start in range(0, len(vector), SLICE_LENGTH):
        slice_bytes = vector[start : start + SLICE_LENGTH].astype(np.float64).tobytes()
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "start": start, "numbers": slice_bytes}], schema
        )


def can_collect(n_parts: int, length: int) -> bool:
    """Return whether ``n_parts`` vectors of size ``length`` can be collected directly to the driver."""
    return n_parts <= 1 or n_parts * length <= MAX_COLLECTED_NUMBERS


def collect_slices() -> Column:
    """Return an aggregate for observing a query's slice rows as ``slices``. Use only if ``can_collect`` is true."""
    return F.expr(
        "collect_list(IF(part IS NULL, NULL, struct(part, start, numbers))) AS slices"
    )


def sum_observed_slices(slices: Sequence[Row], length: int) -> np.ndarray:
    """Sum the vectors observed with ``collect_slices``."""
    return _sum_slices(
        pa.Table.from_pylist([row.asDict() for row in slices], SLICE_SCHEMA), length
    )


def add_up(slices: DataFrame, n_parts: int, length: int) -> np.ndarray:
    """Sum the vectors of parts ``0 .. n_parts - 1``. Missing parts are treated as zero."""
    ship_package(slices.sparkSession)
    slices = slices.where("part IS NOT NULL").select(*SLICE_SCHEMA.names)
    while not can_collect(n_parts, length):
        slices = (
            slices.selectExpr("*", f"int(part DIV {FAN_IN}) AS parent")
            .groupBy("parent", "start")
            .applyInArrow(_sum_siblings, from_arrow_schema(SLICE_SCHEMA))
        )
        n_parts = -(-n_parts // FAN_IN)
    return _sum_slices(slices.toArrow(), length)


def _sum_slices(slices: pa.Table, length: int) -> np.ndarray:
    total = np.zeros(length)
    for start, values in _iter_sorted_slices(slices):
        total[start : start + len(values)] += values
    return total


def _sum_siblings(siblings: pa.Table) -> pa.Table:
    total = sum(values for _, values in _iter_sorted_slices(siblings))
    return pa.table(
        [siblings["parent"][:1], siblings["start"][:1], [total.tobytes()]],
        schema=SLICE_SCHEMA,
    )


def _iter_sorted_slices(slices: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for row_idx in np.argsort(slices["part"].to_numpy(), kind="stable").tolist():
        yield slices["start"][row_idx].as_py(), np.frombuffer(
            slices["numbers"][row_idx].as_buffer()
        )
