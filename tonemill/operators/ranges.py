"""Range partitioning that bounds the size of each range in bytes, regardless of table size.

Up to 4,096 range boundaries are embedded in the query plan as a literal. Larger tables use a second
level: the boundaries within each coarse range are staged in a lookup table and joined to the rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tonemill.functions.draws import DRAW_BITS
from tonemill.session import get_broadcast_threshold, get_task_count
from tonemill.sources.scratch import stage
from tonemill.sources.tables import stored_bytes

TASK_BYTES = 128 << 20
# Small tasks are used only to reach the session's shuffle partition count, and tiny ones only to use all its cores.
SMALL_TASK_BYTES = 8 << 20
TINY_TASK_BYTES = 1 << 19
# Each task processes several consecutive ranges to balance task sizes.
RANGES_PER_TASK = 8
MIN_RANGE_BITS, MAX_CUT_BITS = 8, 12
SAMPLES_PER_RANGE = 16
MAX_BROADCAST_BOUNDARY_BYTES = 256 << 20
# Expansion factor over the stored size, and minimum row size, assumed when the caller gives no ``row_bytes``.
EXPANSION, MIN_ROW_BYTES = 2, 64
# Cap the assumed average size of a string, array or struct, so small results from huge tables are not overestimated.
MAX_VALUE_BYTES = 1 << 16
LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RangePartitioner:
    """``count`` ordered ranges for ``n_tasks`` tasks. ``add_to(df, name)`` adds each row's zero-based range id."""

    count: int
    n_tasks: int
    add_to: Callable[[DataFrame, str], DataFrame]


def build_uniform_partitioner(df: DataFrame, random_col: str) -> RangePartitioner:
    """Build a range partitioner on ``random_col``. Its values are uniformly distributed, so no scan is needed."""
    n_tasks, bits = _plan_partitioning(
        df.sparkSession, EXPANSION * stored_bytes(df) or None
    )
    range_id = (F.shiftright(random_col, DRAW_BITS - bits) + (1 << bits - 1)).cast(
        "int"
    )
    return RangePartitioner(
        1 << bits, n_tasks, lambda rows, name: rows.withColumn(name, range_id)
    )


def build_key_partitioner(
    df: DataFrame, keys: Sequence[str], row_bytes: str | None = None
) -> RangePartitioner:
    """Build a range partitioner on ascending ``keys``, balanced by row count or the SQL expression ``row_bytes``.

    Sizing runs one aggregation, and each level of boundaries scans the keys once. Put grouping columns
    first so that small groups stay together and large ones are split.
    """
    key = keys[0] if len(keys) == 1 else f"struct({', '.join(keys)})"
    weighted_keys = df.selectExpr(
        f"{key} AS key", f"bigint({row_bytes or 1}) AS weight"
    )
    total_weight = weighted_keys.selectExpr("coalesce(sum(weight), 0)").first()[0]
    n_tasks, bits = _plan_partitioning(
        df.sparkSession,
        total_weight if row_bytes else _estimate_bytes(df, total_weight),
    )

    def sample_keys(n_ranges: int, seed: int) -> DataFrame:
        return weighted_keys.filter(
            f"rand({seed}) * {total_weight} < weight * {SAMPLES_PER_RANGE * n_ranges}D"
        ).select("key")

    coarse_bits = min(bits, MAX_CUT_BITS)
    boundaries = _build_boundaries_literal(
        sample_keys(1 << coarse_bits, 0), coarse_bits
    )
    coarse_id = search_boundaries(F.expr(key), boundaries, coarse_bits)
    if bits == coarse_bits:
        return RangePartitioner(
            1 << bits, n_tasks, lambda rows, name: rows.withColumn(name, coarse_id)
        )
    fine_sample = sample_keys(RANGES_PER_TASK * n_tasks, 1 << 32)
    fine_sample = fine_sample.withColumn(
        "_coarse", search_boundaries(F.col("key"), boundaries, coarse_bits)
    )
    return _build_two_level_partitioner(fine_sample, key, coarse_id, n_tasks)


def search_boundaries(value: Column, boundaries: Column, bits: int) -> Column:
    """Binary search up to ``2 ** bits`` sorted ``boundaries`` for the index of the last one <= ``value`` (0 if none)."""

    def advance_index(index: Column, step: Column) -> Column:
        candidate = index + step
        return F.when(value >= F.get(boundaries, candidate), candidate).otherwise(index)

    steps = ", ".join(str(1 << bit) for bit in reversed(range(bits)))
    return F.aggregate(F.expr(f"array({steps})"), F.lit(0), advance_index)


def _estimate_bytes(df: DataFrame, n_rows: int) -> int:
    max_row_bytes = sum(
        8 if isinstance(field.dataType, NumericType) else MAX_VALUE_BYTES
        for field in df.schema
    )
    return max(
        min(EXPANSION * stored_bytes(df), max_row_bytes * n_rows),
        MIN_ROW_BYTES * n_rows,
    )


def _plan_partitioning(spark: SparkSession, n_bytes: int | None) -> tuple[int, int]:
    """Return the task count and range id bit width for ``n_bytes``, using the session's task count if it is None."""
    n_tasks = get_task_count(spark)
    if n_bytes is not None:
        min_parallelism = min(
            spark.sparkContext.defaultParallelism, n_bytes // TINY_TASK_BYTES
        )
        n_tasks = max(
            1,
            -(-n_bytes // TASK_BYTES),
            min(n_tasks, n_bytes // SMALL_TASK_BYTES),
            min_parallelism,
        )
    return n_tasks, max((RANGES_PER_TASK * n_tasks - 1).bit_length(), MIN_RANGE_BITS)


def _build_boundaries_literal(sample: DataFrame, bits: int) -> Column:
    """Collect evenly spaced keys from a bounded sample into a literal, so every use gets the same boundaries."""
    quantiles_sql = f"transform(sequence(0L, {(1 << bits) - 1}), i -> get(keys, int(shiftright(i * size(keys), {bits}))))"
    boundaries = sample.selectExpr("sort_array(collect_list(key)) AS keys").selectExpr(
        f"{quantiles_sql} AS cuts"
    )
    boundaries_json = boundaries.select(
        F.to_json("cuts", LOSSLESS_JSON_OPTIONS)
    ).collect()[0][0]
    return F.from_json(
        F.lit(boundaries_json),
        boundaries.schema["cuts"].dataType,
        LOSSLESS_JSON_OPTIONS,
    )


def _build_two_level_partitioner(
    sample: DataFrame, key: str, coarse_id: Column, n_tasks: int
) -> RangePartitioner:
    """Split each coarse range every ``SAMPLES_PER_RANGE`` sampled keys, so larger ranges get more subranges."""
    spark = sample.sparkSession
    n_coarse = 1 << MAX_CUT_BITS
    all_ranges = sample.unionByName(
        spark.range(n_coarse).selectExpr("int(id) AS _coarse"), allowMissingColumns=True
    )
    boundaries_sql = f"filter(sort_array(collect_list(key)), (key, place) -> (place + 1) % {SAMPLES_PER_RANGE} = 0)"
    boundaries = stage(
        all_ranges.groupBy("_coarse").agg(F.expr(f"{boundaries_sql} AS _cuts")),
        "cut-points",
    )
    range_stats = boundaries.selectExpr(
        "_coarse", "size(_cuts) + 1 AS n", "octet_length(to_json(_cuts)) AS n_bytes"
    )
    sizes = sorted(range_stats.collect())
    offsets = [0, *accumulate(size.n for size in sizes)]
    can_broadcast = (
        get_broadcast_threshold(spark) >= 0
        and sum(size.n_bytes for size in sizes) <= MAX_BROADCAST_BOUNDARY_BYTES
    )

    def add_range_id(df: DataFrame, name: str) -> DataFrame:
        rows = df.withColumns(
            {"_key": F.expr(key), "_coarse": coarse_id, "_passed": F.lit(0)}
        )
        if can_broadcast:
            rows = rows.join(F.broadcast(boundaries), "_coarse", "left")
        else:
            # A coarse range is too large for one task, so salt the join key and replicate the boundaries per salt.
            n_salts = 1 + RANGES_PER_TASK * n_tasks // n_coarse
            join_keys = ["_coarse", "_salt"]
            replicated = boundaries.selectExpr(
                "*", f"explode(sequence(0L, {n_salts - 1})) AS _salt"
            ).hint("shuffle_hash")
            salted = rows.selectExpr("*", f"pmod(xxhash64(_key), {n_salts}) AS _salt")
            rows = salted.repartition(n_tasks, *join_keys).join(
                replicated.repartition(n_tasks, *join_keys), join_keys, "left"
            )
        # Unroll the binary search, since a higher-order function would copy the boundary array for every row.
        for step in (
            1 << bit
            for bit in reversed(range(max(size.n for size in sizes).bit_length()))
        ):
            should_advance_sql = f"_key >= get(_cuts, _passed + {step - 1})"
            rows = rows.withColumn(
                "_passed", F.expr(f"_passed + IF({should_advance_sql}, {step}, 0)")
            )
        offset = F.from_json(F.lit(str(offsets)), "array<int>")[F.col("_coarse")]
        return rows.withColumn(name, offset + F.col("_passed")).drop(
            "_key", "_coarse", "_passed", "_cuts", "_salt"
        )

    return RangePartitioner(offsets[-1], n_tasks, add_range_id)
