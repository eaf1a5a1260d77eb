"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over a whole corpus.

Each byte is predicted bit by bit. For every context (of depth 0 bytes and up) and every bit prefix of
the byte, a *node* counts the zeros and ones that followed. A node's weighted probability is the average
of its Krichevsky-Trofimov (KT) probability and the product of its children's weighted probabilities, so
the root is a mixture of all context trees up to the given depth. KT probabilities depend only on counts,
not on symbol order, so the tree can be computed from a table of n-gram counts.

A *gram* is an n-gram packed into an integer: the most significant byte is the predicted byte, followed
by its context, most recent byte first. Weights are computed bottom-up in *tiers* of two levels. Each
tier partitions into subtrees of at most 65,536 grams, regardless of corpus size or skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.llm.batches import mark_run_starts, overlapping_view, rebatch_by_group
from tonemill.llm.frames import Workspace

MAX_DEPTH = 6
LEVELS_PER_TIER = 2
BIT_POSITIONS = range(8)
GRAMS_AT_ONCE = 1 << 16
WEIGHTED_TIER_SCHEMA = "gram long, n_all long, n_train long, own array<double>, deferred array<double>, log_weighted array<double>"

_log_gamma = np.vectorize(math.lgamma, otypes=[float])
_LOG_GAMMA_OF_HALVES = _log_gamma(np.arange(1 << 12).clip(1) / 2)


def extract_grams(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the gram for each byte of ``data``, skipping the first ``depth`` bytes."""
    return overlapping_view(data, "<i8")[: max(len(data) - depth, 0)] & (
        (1 << 8 * (depth + 1)) - 1
    )


def compute_gram_probabilities(
    counts_df: DataFrame, depth: int, workspace: Workspace
) -> DataFrame:
    """Compute the log probability of each gram's predicted byte given its context.

    Maps ``(gram, n_all, n_train)`` to ``(gram, n_all, log10_p)``, where ``n_train`` is the gram's
    training count. Grams unseen in training also get a probability.
    """
    tier_df = workspace.keep(_compute_tier_weights(counts_df, depth))
    predictions_df = tier_df.selectExpr("gram", "n_all", "own AS p")
    for tier_depth in range(depth - LEVELS_PER_TIER, -1, -LEVELS_PER_TIER):
        tier_df = workspace.keep(
            _compute_tier_weights(_roll_up_tier(tier_df), tier_depth)
        )
        parent_df = tier_df.selectExpr("gram AS shortened", "own", "deferred")
        mixture_sql = ", ".join(
            f"own[{bit}] + deferred[{bit}] * p[{bit}]" for bit in BIT_POSITIONS
        )
        predictions_df = (
            predictions_df.withColumn(
                "shortened", F.shiftright("gram", 8 * (depth - tier_depth))
            )
            .join(parent_df, "shortened")
            .selectExpr("gram", "n_all", f"array({mixture_sql}) AS p")
        )
    product_sql = " * ".join(f"p[{bit}]" for bit in BIT_POSITIONS)
    return predictions_df.selectExpr(
        "gram", "n_all", f"log10({product_sql}) AS log10_p"
    )


def _roll_up_tier(tier_df: DataFrame) -> DataFrame:
    """Truncate grams to the parent tier's context length and sum their counts and log probabilities."""
    return tier_df.groupBy(F.shiftright("gram", 8 * LEVELS_PER_TIER).alias("gram")).agg(
        F.sum("n_all").alias("n_all"),
        F.sum("n_train").alias("n_train"),
        F.array(*(F.sum(F.col("log_weighted")[bit]) for bit in BIT_POSITIONS)).alias(
            "log_weighted"
        ),
    )


def _compute_tier_weights(grams_df: DataFrame, depth: int) -> DataFrame:
    """Compute node weights for level ``depth`` and its parent level.

    For each bit of a gram, the tier predicts ``own + deferred * p``, where ``p`` is the prediction of
    the deeper tiers. Each node's ``log_weighted`` probability is stored on exactly one of its grams.
    """
    min_depth = max(depth - LEVELS_PER_TIER + 1, 0)
    is_leaf_tier = "log_weighted" not in grams_df.columns

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["subtree"], GRAMS_AT_ONCE):
            grams = batch["gram"].to_numpy()
            counts = batch["n_train"].to_numpy()
            log_probs = (
                None
                if is_leaf_tier
                else batch["log_weighted"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(BIT_POSITIONS))
                .T
            )
            own, deferred = np.zeros((len(BIT_POSITIONS), len(grams))), np.ones(
                (len(BIT_POSITIONS), len(grams))
            )
            for level in range(depth, min_depth - 1, -1):
                context = (grams >> 8 * (depth - level)) & ((1 << 8 * level) - 1)
                estimate, weight, log_probs = _compute_level_weights(
                    context << 8 | grams >> 8 * depth, counts, log_probs
                )
                own, deferred = (
                    weight * estimate + (1 - weight) * own,
                    (1 - weight) * deferred,
                )
            offsets = pa.array(
                np.arange(len(grams) + 1) * len(BIT_POSITIONS), pa.int32()
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values.T.ravel())
                for values in (own, deferred, log_probs)
            ]
            names = ["gram", "n_all", "n_train", "own", "deferred", "log_weighted"]
            yield pa.record_batch(
                [*batch.select(names[:3]).columns, *list_arrays], names
            )

    subtrees_df = grams_df.selectExpr(
        "*",
        f"shiftright(gram, {8 * (depth - min_depth)}) & {(1 << 8 * min_depth) - 1} AS subtree",
    )
    return (
        subtrees_df.repartition("subtree")
        .sortWithinPartitions("subtree", "gram")
        .mapInArrow(compute_weights, WEIGHTED_TIER_SCHEMA)
    )


def _compute_level_weights(
    paths: np.ndarray, counts: np.ndarray, child_log_probs: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the KT estimates, their mixture weights and the log weighted probabilities, by bit and gram.

    A path is a context followed by the predicted byte. ``child_log_probs`` holds the children's log
    weighted probabilities. If it is None, the nodes are leaves and their estimates get weight 1.
    """
    order = np.argsort(paths, kind="stable")
    paths, counts = paths[order], counts[order]
    estimate, weight, log_probs = np.zeros((3, len(BIT_POSITIONS), len(paths)))
    for bit in BIT_POSITIONS:
        is_node_start = mark_run_starts(paths >> 8 - bit)
        is_one = (paths >> 7 - bit) & 1
        node_starts = np.flatnonzero(is_node_start)
        node_ids = np.cumsum(is_node_start) - 1
        totals = np.add.reduceat(counts, node_starts)
        ones = np.add.reduceat(counts * is_one, node_starts)
        log_kt = log_weighted = _log_kt(totals - ones, ones)
        if child_log_probs is not None:
            log_kt = log_kt - math.log(2)
            log_weighted = np.logaddexp(
                log_kt,
                np.add.reduceat(child_log_probs[bit, order], node_starts) - math.log(2),
            )
        estimate[bit, order] = (
            np.where(is_one, ones[node_ids], (totals - ones)[node_ids]) + 0.5
        ) / (totals[node_ids] + 1)
        weight[bit, order] = np.exp(log_kt - log_weighted)[node_ids]
        log_probs[bit, order[node_starts]] = log_weighted
    return estimate, weight, log_probs


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log KT probability of a sequence with the given counts of zeros and ones."""

    def log_gamma_of_half(doubled: np.ndarray) -> np.ndarray:
        values = _LOG_GAMMA_OF_HALVES.take(doubled, mode="clip")
        exceeds_table = doubled >= len(_LOG_GAMMA_OF_HALVES)
        values[exceeds_table] = _log_gamma(doubled[exceeds_table] / 2)
        return values

    log_numerator = log_gamma_of_half(2 * zeros + 1) + log_gamma_of_half(2 * ones + 1)
    return log_numerator - log_gamma_of_half(2 * (zeros + ones + 1)) - math.log(math.pi)
