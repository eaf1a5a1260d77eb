"""Epoch shuffles and batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.config import HeadConfig, MlmConfig, RunConfig
from tonemill.functions.draws import draw, feistel_permutation_sql
from tonemill.operators.ordering import with_position
from tonemill.operators.ranges import build_uniform_partitioner


def batch_size_sql(config: RunConfig) -> str:
    """SQL for the batch size of a row's ``split``."""
    return f"IF(split = 'train', {config.batch_size}, {config.eval_batch_size})"


def step_sql(n_rows: str, config: MlmConfig | HeadConfig) -> str:
    """SQL for the step, from 0, that learns from a row's ``batch_no`` in a train pass of ``n_rows``.

    The steps' numbers of batches are at most one apart, and there are never more steps than batches.
    """
    n_steps = f"least({config.steps_per_epoch}, ({n_rows} + {config.batch_size - 1}) DIV {config.batch_size})"
    return f"int(batch_no * {config.batch_size} * {n_steps} DIV {n_rows})"


def _epochs_sql(config: RunConfig) -> str:
    """Train and validation rows are passed over in every epoch, and test rows once."""
    return f"sequence(0, IF(split = 'test', 0, {config.epochs - 1}))"


def _pass_key_sql(config: RunConfig) -> str:
    return f"{config.seed}L, split, epoch"


def _grid_sql(size: str) -> list[str]:
    """The largest near-square grid within ``size``."""
    return [
        f"floor(sqrt({size})) AS _width",
        f"{size} DIV floor(sqrt({size})) AS _height",
    ]


def _permutation_round_sql(number: str, size: str, seed: str) -> str:
    """Scramble and mirror. The few numbers beyond the grid sit out, and take part the second time."""
    return f"{size} - 1 - {feistel_permutation_sql(number, '_width', '_height', seed)}"


def with_permutation(df: DataFrame, index: str, size: str, key: str) -> DataFrame:
    """Add ``pos``, the place of ``index`` in the permutation of ``0 .. size - 1`` that ``key`` picks.

    Each row computes its own place, so any number of rows are reordered without being moved.
    """
    return (
        df.selectExpr("*", *_grid_sql(size), f"xxhash64({key}) AS _seed")
        .selectExpr("*", f"{_permutation_round_sql(index, size, '_seed')} AS _halfway")
        .selectExpr("*", f"{_permutation_round_sql('_halfway', size, '~_seed')} AS pos")
        .drop("_width", "_height", "_seed", "_halfway")
    )


def with_random_position(
    df: DataFrame, key: str, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``pos``, which numbers each group's rows in random order, and the ``group_size``."""
    return with_position(
        df.withColumn("_order", draw("shuffle", seed, *by, key)),
        "pos",
        by=by,
        order=["_order", key],
        ranges=build_uniform_partitioner(df, "_order"),
        group_size="group_size",
    ).drop("_order")


def shuffle_epochs(
    df: DataFrame, key: str, epochs: int = 5, seed: int = 0
) -> DataFrame:
    """One row per input row and ``epoch``, with its ``pos`` in that epoch's order of the table.

    The rows are numbered once; every epoch's order is a permutation of those numbers.
    """
    numbered = with_random_position(df, key, seed).withColumnRenamed("pos", "_number")
    passes = numbered.selectExpr("*", f"explode(sequence(0, {epochs - 1})) AS epoch")
    shuffled = with_permutation(passes, "_number", "group_size", f"{seed}L, epoch")
    return shuffled.drop("_number", "group_size")


def explode_passes(
    df: DataFrame, index: str, size: str, config: RunConfig
) -> DataFrame:
    """One row per input row and ``epoch``, with its ``pos`` and ``batch_no`` in that pass.

    ``index`` numbers the ``size`` rows of each ``split`` from 0.
    """
    passes = df.selectExpr("*", f"explode({_epochs_sql(config)}) AS epoch")
    shuffled = with_permutation(passes, index, size, _pass_key_sql(config))
    return shuffled.selectExpr("*", f"pos DIV {batch_size_sql(config)} AS batch_no")


def with_batch_numbers(
    df: DataFrame, index: str, size: str, config: RunConfig
) -> DataFrame:
    """Add ``batch_nos``, the list of the batches that ``into_passes`` gives the row."""
    seeds = (
        f"transform({_epochs_sql(config)}, epoch -> xxhash64({_pass_key_sql(config)}))"
    )
    halfway = (
        f"transform(_seeds, seed -> {_permutation_round_sql(index, size, 'seed')})"
    )
    batch_no = f"({_permutation_round_sql('halfway', size, '~seed')}) DIV {batch_size_sql(config)}"
    return (
        df.selectExpr("*", *_grid_sql(size), f"{seeds} AS _seeds")
        .selectExpr(
            "*",
            f"zip_with({halfway}, _seeds, (halfway, seed) -> {batch_no}) AS batch_nos",
        )
        .drop("_width", "_height", "_seeds")
    )


def assign_batches(
    df: DataFrame, order: Sequence[str], size: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Cut each group's ordered rows into consecutive batches, keeping a short last one.

    ``size`` is a number or SQL. Adds ``batch_no``, the row's ``slot`` in it, and ``batch_rows``.
    """
    return with_position(df, "_pos", order=order, by=by, group_size="_rows").selectExpr(
        "* EXCEPT (_pos, _rows)",
        f"_pos DIV {size} AS batch_no",
        f"int(_pos % {size}) AS slot",
        f"int(least({size}, _rows - _pos + _pos % {size})) AS batch_rows",
    )


def collate(
    batched: DataFrame, columns: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """One row per batch. ``columns`` maps each new list to the column it stacks in slot order."""
    members = f"sort_array(collect_list(struct(slot, {', '.join(columns.values())}))) AS members"
    stacks = [f"members.{source} AS {name}" for name, source in columns.items()]
    return (
        batched.groupBy(*by, "batch_no")
        .agg(F.expr(members))
        .selectExpr(*by, "batch_no", *stacks)
    )


def uncollate(batches: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The inverse of ``collate``: turn parallel lists into one row per ``slot``."""
    lists = ", ".join(columns)
    slots = batches.selectExpr(
        f"* EXCEPT ({lists})", f"posexplode(arrays_zip({lists})) AS (slot, _row)"
    )
    return slots.selectExpr(
        "* EXCEPT (_row)", *(f"_row.{name} AS {row}" for name, row in columns.items())
    )
