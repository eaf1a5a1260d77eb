"""Distributed row numbers and running aggregates for windows too large for one task.

A window over a whole table, or over a heavily skewed group, runs in a single task. This module
range-partitions the rows instead (see ``ranges``). Per-range totals give each range an offset, the
aggregate of all preceding ranges, which is prepended as an extra row before a window is applied within
the range. Rows are shuffled once, each task gets a contiguous slice of the sort order, and the result
does not depend on the range boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.operators.ranges import RangePartitioner, build_key_partitioner
from tonemill.sources.scratch import stage

# Above this many ranges, the per-range totals are themselves range-partitioned and aggregated recursively.
TOTALS_PER_TASK = 1 << 16
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_preceding_aggregates(
    df: DataFrame,
    aggregates: dict[str, tuple[str, str]],
    *,
    order: Sequence[str],
    by: Sequence[str] = (),
    ranges: RangePartitioner | None = None,
    totals: dict[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group.

    ``aggregates`` maps each output column to a function (``sum``, ``min`` or ``max``) and its input
    SQL expression. With no preceding rows, a sum is 0 and the others are null. ``totals`` maps extra
    output columns to one of the aggregates, computed over the whole group. ``order`` must be unique
    within a group, and ``ranges`` must follow the same ascending order. ``df`` is read twice, so
    stage it first if the columns used here are expensive to compute.
    """
    ranges = ranges or build_key_partitioner(df, [*by, *order])
    functions = [function for function, _ in aggregates.values()]
    total_indices = {
        total_col: list(aggregates).index(name)
        for total_col, name in (totals or {}).items()
    }
    value_exprs = [
        f"{value_sql} AS _value{i}"
        for i, (_, value_sql) in enumerate(aggregates.values())
    ]
    data_rows = ranges.add_to(df, "_range").selectExpr(
        "*", *value_exprs, "true AS _is_row"
    )
    offsets = _compute_range_offsets(
        data_rows, by, functions, sorted(set(total_indices.values())), ranges.count
    )

    partition_sql = ", ".join(["_range", "_task", *by])
    order_sql = ", ".join(["_is_row", *order])
    preceding_window = (
        f"OVER (PARTITION BY {partition_sql} ORDER BY {order_sql} {PRECEDING_FRAME})"
    )
    running_exprs = [
        f"coalesce({function}(_value{i}) {preceding_window}, {0 if function == 'sum' else 'NULL'}) AS {name}"
        for i, (name, function) in enumerate(zip(aggregates, functions))
    ]
    total_exprs = [
        f"first(_total{i}) {preceding_window} AS {total_col}"
        for total_col, i in total_indices.items()
    ]
    return (
        data_rows.unionByName(
            offsets.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .selectExpr(
            "*", f"int(bigint(_range) * {ranges.n_tasks} DIV {ranges.count}) AS _task"
        )
        .repartitionById(ranges.n_tasks, "_task")
        .selectExpr(
            *(f"`{name}`" for name in df.columns),
            *running_exprs,
            *total_exprs,
            "_is_row",
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def with_position(
    df: DataFrame,
    name: str,
    *,
    order: Sequence[str],
    by: Sequence[str] = (),
    ranges: RangePartitioner | None = None,
    group_size: str | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, and the group's row count if ``group_size`` names a column."""
    totals = {group_size: name} if group_size else None
    return with_preceding_aggregates(
        df, {name: ("sum", "1L")}, order=order, by=by, ranges=ranges, totals=totals
    )


def _compute_range_offsets(
    data_rows: DataFrame,
    by: Sequence[str],
    functions: list[str],
    total_indices: list[int],
    n_ranges: int,
) -> DataFrame:
    """Return one row per range and group, aggregating preceding ranges as ``_value`` and all ranges as ``_total``."""
    partial_aggs = [
        F.expr(f"{function}(_value{i}) AS _own{i}")
        for i, function in enumerate(functions)
    ]
    per_range = data_rows.groupBy(F.col("_range").alias("_number"), *by).agg(
        *partial_aggs
    )
    aggregates = {
        f"_before{i}": (function, f"_own{i}") for i, function in enumerate(functions)
    }
    if n_ranges > TOTALS_PER_TASK:
        n_tasks = -(-n_ranges // TOTALS_PER_TASK)
        task_id = F.expr(f"int(_number DIV {TOTALS_PER_TASK})")
        coarse_partitioner = RangePartitioner(
            n_tasks, n_tasks, lambda df, name: df.withColumn(name, task_id)
        )
        totals = {f"_all{i}": f"_before{i}" for i in total_indices}
        staged = stage(per_range, "range-totals")
        offsets = with_preceding_aggregates(
            staged,
            aggregates,
            order=["_number"],
            by=by,
            ranges=coarse_partitioner,
            totals=totals,
        )
    else:
        partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
        preceding_window = (
            f"OVER ({partition_clause} ORDER BY _number {PRECEDING_FRAME})"
        )
        offsets = per_range.selectExpr(
            "*",
            *(
                f"{function}({value_sql}) {preceding_window} AS {name}"
                for name, (function, value_sql) in aggregates.items()
            ),
            *(
                f"{functions[i]}(_own{i}) OVER ({partition_clause}) AS _all{i}"
                for i in total_indices
            ),
        )
    return offsets.selectExpr(
        "_number AS _range",
        *by,
        *(f"_before{i} AS _value{i}" for i in range(len(functions))),
        *(f"_all{i} AS _total{i}" for i in total_indices),
    )
