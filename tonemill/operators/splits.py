"""Reproducible random splits with exact sizes.

Each row gets a pseudorandom draw derived from its key and a seed, and the rows with the lowest
draws are held out. The cutoff is found with histograms that read only the key column. Membership
is then a column expression, so it needs no shuffle and depends only on the seeds and the set of keys.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.config import SPLITS, RunConfig
from tonemill.functions.draws import DRAW_BITS, MIN_DRAW, draw
from tonemill.operators.ordering import with_position
from tonemill.operators.ranges import build_uniform_partitioner

# Bins per doubling of the distance from the expected cutoff in the first histogram (at most 65,538
# in total). One histogram usually finds the exact cutoff for a million rows, and two for a trillion.
BINS_PER_DOUBLING = 512
REFINING_BINS = 4096


@dataclass(frozen=True)
class Holdout:
    """A random holdout set: its membership predicate and the held-out and remaining row counts."""

    member: Column
    n_held: int
    n_rest: int


@dataclass(frozen=True)
class Split:
    """A train/validation/test split of a table whose rows are identified by ``key``."""

    key: str
    name: Column
    order: Column
    sizes: dict[str, int]

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's ``split`` and ``split_order``, its random sort key within the split."""
        return df.withColumns({"split": self.name, "split_order": self.order})

    def number(self, df: DataFrame) -> DataFrame:
        """Add each row's ``split``, its ``split_pos`` in random order and the ``split_size``."""
        return with_position(
            self.label(df),
            "split_pos",
            by=["split"],
            order=["split_order", self.key],
            ranges=build_uniform_partitioner(df, "split_order"),
            group_size="split_size",
        ).drop("split_order")


def draw_holdout(
    df: DataFrame, key: str, fraction: float, seed: int, name: str
) -> Holdout:
    """Sample exactly ``ceil(fraction * n)`` of the ``n`` rows. ``key`` must be unique."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie in [0, 1], not {fraction}")
    row_draw = draw(name, seed, key)
    draws = df.select(row_draw.alias("draw"))
    distance_sql = f"(double(draw) - {MIN_DRAW + fraction * 2.0**DRAW_BITS}D)"
    bin_mins, bin_maxes, cumulative_counts = _collect_histogram(
        draws,
        f"signum({distance_sql}) * floor(log2(1 + abs({distance_sql})) * {BINS_PER_DOUBLING})",
    )
    n_total = cumulative_counts[-1] if cumulative_counts else 0
    n_holdout = n_needed = math.ceil(Fraction(str(fraction)) * n_total)
    if n_holdout == 0:
        return Holdout(F.lit(False), 0, n_total)
    while True:
        bin_idx = bisect_left(cumulative_counts, n_needed)
        low, high = bin_mins[bin_idx], bin_maxes[bin_idx]
        if cumulative_counts[bin_idx] == n_needed:
            return Holdout(row_draw <= high, n_holdout, n_total - n_holdout)
        if low == high:
            raise ValueError(f"cannot split exactly: values of {key} repeat")
        n_needed -= cumulative_counts[bin_idx - 1] if bin_idx else 0
        bin_mins, bin_maxes, cumulative_counts = _collect_histogram(
            draws.filter(f"draw BETWEEN {low}L AND {high}L"),
            f"(draw - {low}L) DIV {(high - low) // REFINING_BINS + 1}L",
        )


def _collect_histogram(
    draws: DataFrame, bin_sql: str
) -> tuple[list[int], list[int], list[int]]:
    """Return the minimum draw, maximum draw and cumulative row count of each bin, in ascending order."""
    bins = draws.groupBy(F.expr(f"{bin_sql} AS bin")).agg(
        F.expr("min(draw) AS low"), F.expr("max(draw) AS high"), F.expr("count(*) AS n")
    )
    bin_mins, bin_maxes, counts = (
        column.to_numpy()
        for column in bins.drop("bin").toArrow().sort_by("low").columns
    )
    return bin_mins.tolist(), bin_maxes.tolist(), counts.cumsum().tolist()


def draw_split(df: DataFrame, key: str, config: RunConfig) -> Split:
    """Sample the validation set, then the test set from the remaining rows, without stratification."""
    val = draw_holdout(df, key, config.val_fraction, config.val_seed, "val")
    test = draw_holdout(
        df.filter(~val.member), key, config.test_fraction, config.test_seed, "test"
    )
    return Split(
        key,
        F.when(val.member, "val").when(test.member, "test").otherwise("train"),
        draw("order", config.val_seed, key),
        dict(zip(SPLITS, (test.n_rest, val.n_held, test.n_held))),
    )


def hold_out(
    df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a ``held_out`` flag and ``split_pos``, which numbers the rows of each subset in random order."""
    is_held_out = draw_holdout(df, key, fraction, seed, "val").member
    flagged = df.withColumns(
        {"held_out": is_held_out, "_order": draw("order", seed, key)}
    )
    partitioner = build_uniform_partitioner(df, "_order")
    numbered = with_position(
        flagged, "split_pos", by=["held_out"], order=["_order", key], ranges=partitioner
    )
    return numbered.drop("_order")
