"""Shard rows by Hilbert clustering on several metadata columns.

Rows that are close on the curve are close in every dimension. Each shard, and each file in it,
holds a contiguous range of the curve and so has a compact bounding box, which lets a filter on any
dimension skip most files. Only built-in Spark functions are used.
"""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.llm.frames import get_column, columns_except
from tonemill.operators.ordering import with_position, with_preceding_aggregates
from tonemill.operators.ranges import (
    MIN_ROW_BYTES,
    build_key_partitioner,
    search_boundaries,
)
from tonemill.sources.versions import Version, VersionedFolder

CELL_BITS = 8
MAX_DIMENSIONS = 5
# Spark's maximum row size.
MAX_ROW_BYTES = (1 << 31) - 1


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    key: str = "doc_id",
    bits: int = CELL_BITS,
    size: str | None = None,
) -> DataFrame:
    """Add each row's Hilbert index (``curve``), zero-based ``shard`` and gapless position in it (``slot``).

    Every dimension is quantised by rank into ``2 ** bits`` cells, which also handles skewed and
    non-numeric columns; nulls go in the lowest cell. Rows are sorted by Hilbert index, then by ``key``
    with nulls first, and split into shards whose row counts differ by at most one. A cell or a group of
    duplicate rows may span shards. With fewer rows than shards, the last shards are empty.

    Large rows may cluster on the curve. ``size`` optionally names a column with each row's approximate
    size in bytes, used to balance tasks and files by bytes; it does not affect row positions.
    """
    if not (
        1 <= len(dimensions) <= MAX_DIMENSIONS and 1 <= bits <= 12 and n_shards >= 1
    ):
        raise ValueError(
            f"use 1 to {MAX_DIMENSIONS} dimensions of 1 to 12 bits, and at least one shard"
        )
    cells = [_quantise_by_rank(df, get_column(df, name), bits) for name in dimensions]
    indexed_df = df.select(
        F.struct(*columns_except(df, ["curve", "shard", "slot"])).alias("row"),
        get_column(df, key).alias("tie"),
        (get_column(df, size) if size else F.lit(None)).alias("size"),
        F.array(*cells).alias("cells"),
    ).select(
        "row",
        "tie",
        "size",
        hilbert_index(F.col("cells"), len(dimensions), bits).alias("curve"),
    )
    sort_cols = ["curve", "tie"]
    row_bytes = size and f"least(greatest(size, {MIN_ROW_BYTES}), {MAX_ROW_BYTES})"
    partitioner = build_key_partitioner(indexed_df, sort_cols, row_bytes)
    numbered_df = with_position(
        indexed_df, "place", order=sort_cols, ranges=partitioner, group_size="n_rows"
    )
    # Each shard gets ``even`` rows, and the first ``spare`` shards get one extra.
    return (
        numbered_df.selectExpr(
            "*", f"n_rows DIV {n_shards} AS even", f"n_rows % {n_shards} AS spare"
        )
        .selectExpr(
            "*",
            "greatest(place DIV (even + 1), (place - spare) DIV greatest(even, 1)) AS shard",
        )
        .selectExpr(
            "row.*",
            "curve",
            "int(shard) AS shard",
            "place - shard * even - least(shard, spare) AS slot",
        )
    )


def write_shards(
    df: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    key: str = "doc_id",
    size: str | None = None,
) -> Version:
    """Write the rows partitioned by shard, along with each file's min/max statistics and slot range."""
    with VersionedFolder(df.sparkSession, path).replace(
        dimensions=list(dimensions)
    ) as version:
        version.write(
            "rows",
            assign_shards(df, dimensions, n_shards, key, size=size),
            partition_by=["shard"],
        )
        written_df = version.read("rows")
        min_max_cols = [
            F.struct(
                *(
                    agg_fn(get_column(written_df, name)).alias(name)
                    for name in dimensions
                )
            ).alias(bound_name)
            for bound_name, agg_fn in (("low", F.min), ("high", F.max))
        ]
        by_file = written_df.groupBy("shard", _file_name(written_df).alias("file"))
        version.write(
            "boxes",
            by_file.agg(
                F.min("slot").alias("first_slot"),
                F.count("*").alias("n_rows"),
                *min_max_cols,
            ),
        )
    return version


def read_shards(
    spark: SparkSession, path: str, within: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read the rows whose dimensions lie ``within`` inclusive bounds, skipping files by min/max statistics."""
    version = VersionedFolder(spark, path).current()
    df = version.read("rows")
    if not within:
        return df
    file_stats_df = version.read("boxes")
    for name, (low, high) in within.items():
        file_stats_df = file_stats_df.filter(
            (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
        )
        df = df.filter(get_column(df, name).between(low, high))
    matching_files = file_stats_df.select("shard", "file").toArrow().to_pydict()
    return df.filter(
        F.col("shard").isin(set(matching_files["shard"]))
        & _file_name(df).isin(matching_files["file"])
    )


def _file_name(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_name"]


def hilbert_index(cells: Column, n_dimensions: int, bits: int) -> Column:
    """Return the Hilbert index of a point given as an array of ``bits``-bit coordinates.

    Starting at the coarsest level, the point's corner of the current cube and the curve's orientation
    determine the next digit of the index and the next orientation.
    """
    n_corners = 1 << n_dimensions
    transitions = _numbers(_build_hilbert_transitions(n_dimensions))

    def apply_transition(state: Column, level: Column) -> Column:
        axis_bits = [
            F.getbit(cells[axis], level) * (1 << axis) for axis in range(n_dimensions)
        ]
        transition = transitions[
            state["orientation"] + functools.reduce(operator.add, axis_bits)
        ]
        digit = transition % n_corners
        return F.struct(
            (state["index"] * n_corners + digit).alias("index"),
            (transition - digit).alias("orientation"),
        )

    initial_state = F.struct(
        F.lit(0).cast("long").alias("index"), F.lit(0).alias("orientation")
    )
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial_state, apply_transition
    )["index"]


def _build_hilbert_transitions(n: int) -> list[int]:
    """Build the state transition table that maps ``orientation + corner`` to ``next orientation + digit``.

    An orientation, encoded as a multiple of 2^n, is the curve's entry corner and exit axis in a cube
    (Hamilton, 2006). Relative to these, the curve visits the corners in Gray-code order.
    """
    n_corners = 1 << n

    def gray_code(value: int) -> int:
        return value ^ (value >> 1)

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (n - shift)) % n_corners

    table = [0] * (n * n_corners * n_corners)
    for orientation in range(n * n_corners):
        axis, entry = divmod(orientation, n_corners)
        for digit in range(n_corners):
            subcube_entry = gray_code((digit - 1) & ~1) if digit else 0
            last_odd = (digit - 1) | 1
            subcube_axis = (
                (gray_code(last_odd) ^ gray_code(last_odd + 1)).bit_length() - 1
                if digit
                else 0
            )
            next_state = (axis + subcube_axis + 1) % n * n_corners + (
                entry ^ rotate_left(subcube_entry, axis + 1)
            )
            table[
                orientation * n_corners
                + (entry ^ rotate_left(gray_code(digit), axis + 1))
            ] = (next_state * n_corners + digit)
    return table


def _quantise_by_rank(df: DataFrame, value: Column, bits: int) -> Column:
    """Map each value to a cell by the mid-rank of the rows that share it. Ranks are exact, not sampled."""
    counts_df = df.groupBy(value.alias("value")).count().filter("value IS NOT NULL")
    ranked_df = with_preceding_aggregates(
        counts_df,
        {"before": ("sum", "count")},
        order=["value"],
        totals={"total": "before"},
    )
    by_cell = ranked_df.groupBy(
        F.expr(f"int(({1 << bits} * (2 * before + count)) DIV (2 * total)) AS cell")
    )
    non_empty_cells = sorted(by_cell.agg(F.min("value")).collect())
    if not non_empty_cells:
        return F.lit(0)
    cells, lower_bounds = zip(*non_empty_cells)
    return F.when(value.isNull(), 0).otherwise(
        _numbers(cells)[search_boundaries(value, F.lit(list(lower_bounds)), bits)]
    )


def _numbers(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")
