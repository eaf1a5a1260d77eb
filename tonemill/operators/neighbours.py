"""A masked-token model based on co-occurrence counts of adjacent tokens.

Counts are additive, so fitting is an aggregation and scoring is a join. The model can have a row for every
token pair, so it is kept as a DataFrame. For incremental, per-epoch training, see ``running_counts``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.tokens import IGNORED_LABEL
from tonemill.models.neighbour_odds import Smoothing
from tonemill.models.pooling import EMBEDDING_LAYER, PoolingEncoder
from tonemill.models.tokenizer import TokenIds
from tonemill.models.weights import Weights
from tonemill.sources.scratch import stage
from tonemill.sources.tables import collect_bounded

MODEL_KIND = "neighbours"
SIDES = ("left", "right")
NO_CONTEXT = -1

# Broadcast the totals (three rows per token and snapshot) while vocabulary size * snapshots is within this limit.
MAX_BROADCAST_ROWS = 1 << 20

FIXED_MIXTURE_SMOOTHING = Smoothing(
    pseudo_count=1.0, discount=0.0, prior=0.0, side_share=0.4
)
# Absolute discounting (Ney et al., 1994) gives more weight to contexts with more observations.
DISCOUNTED_SMOOTHING = Smoothing(
    pseudo_count=0.5, discount=0.75, prior=1.0, side_share=0.5
)


def explode_selected_positions(
    blocks: DataFrame, ids: TokenIds, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per selected position, with ``keep_cols``, ``pos``, the true ``token`` and its neighbours.

    ``left_id`` and ``right_id`` come from the masked input and default to the mask id at block boundaries.
    """
    return (
        blocks.selectExpr(*keep_cols, "input_ids", "posexplode(labels) AS (pos, token)")
        .filter(f"token != {IGNORED_LABEL}")
        .selectExpr(
            *keep_cols,
            "pos",
            "token",
            f"coalesce(get(input_ids, pos - 1), {ids.mask}) AS left_id",
            f"coalesce(get(input_ids, pos + 1), {ids.mask}) AS right_id",
        )
    )


def count_observations(
    positions: DataFrame, ids: TokenIds, by: Sequence[str] = ()
) -> DataFrame:
    """Count each ``token`` as a unigram and as a bigram with each unmasked neighbour (its ``context``)."""
    unpivot_sql = f"stack(3, 'alone', {NO_CONTEXT}, 'left', left_id, 'right', right_id) AS (side, context)"
    observations = positions.selectExpr(*by, unpivot_sql, "token").filter(
        f"context != {ids.mask}"
    )
    return observations.groupBy(*by, "side", "context", "token").agg(
        F.expr("count(*) AS n")
    )


@dataclass(frozen=True)
class NeighbourModel:
    """One or more snapshots of the unigram and bigram counts, identified by the ``snapshot`` column."""

    counts: DataFrame
    snapshots: Sequence[int]
    ids: TokenIds
    smoothing: Smoothing

    @classmethod
    def of(
        cls, counts: DataFrame, ids: TokenIds, smoothing: Smoothing
    ) -> NeighbourModel:
        """Create a model with a stored counts table as its only snapshot, numbered 0."""
        return cls(counts.selectExpr("0 AS snapshot", "*"), [0], ids, smoothing)

    @classmethod
    def fit(
        cls, train: DataFrame, ids: TokenIds, smoothing: Smoothing
    ) -> NeighbourModel:
        """Fit snapshot 0 on all selected positions in ``train``."""
        return cls.of(stage(count_observations(train, ids), "counts"), ids, smoothing)

    @classmethod
    def fit_by_epoch(
        cls,
        train: DataFrame,
        epochs: Sequence[int],
        ids: TokenIds,
        smoothing: Smoothing,
    ) -> NeighbourModel:
        """Fit a snapshot for each of ``epochs`` from the cumulative counts up to and including that epoch."""
        epoch_window = "OVER (PARTITION BY context, token, side ORDER BY epoch)"
        snapshots_sql = f"filter({_int_array_sql(epochs)}, e -> e >= epoch AND (next IS NULL OR e < next))"
        counts = (
            count_observations(train, ids, ["epoch"])
            .selectExpr(
                "*",
                f"sum(n) {epoch_window} AS so_far",
                f"lead(epoch) {epoch_window} AS next",
            )
            .selectExpr(
                f"explode({snapshots_sql}) AS snapshot",
                "side",
                "context",
                "token",
                "so_far AS n",
            )
        )
        return cls(stage(counts, "counts"), epochs, ids, smoothing)

    def score(self, positions: DataFrame, snapshot_sql: str = "0") -> DataFrame:
        """Add ``p``, the probability of ``token`` given its neighbours.

        ``snapshot_sql`` selects the snapshot used to score each row. Bigram counts are joined from a
        stored table, which Spark broadcasts if it is small enough. Otherwise, AQE skew join
        handling splits the partitions of very frequent bigrams.
        """
        smoothing = self.smoothing
        bigram_counts = self.counts.filter("side != 'alone'").selectExpr(
            f"{self._pair_key(self._context_key('side', 'context'))} AS key",
            "n AS value",
        )
        totals = self._totals()
        # Each table is read once for all its joins. Joins that may shuffle run first, while rows are narrow.
        context_keys = {
            side: self._context_key(f"'{side}'", f"{side}_id") for side in SIDES
        }
        lookups = [
            (f"{side}_n", self._pair_key(context_key), bigram_counts)
            for side, context_key in context_keys.items()
        ]
        lookups += [
            (f"{side}_seen", context_key, totals)
            for side, context_key in context_keys.items()
        ]
        lookups += [("token_seen", self._context_key("'alone'", "token"), totals)]
        lookups += [
            ("all_seen", self._context_key("'alone'", str(self.ids.size)), totals)
        ]
        joined = positions.selectExpr("*", f"{snapshot_sql} AS snapshot")
        for name, join_key, lookup in lookups:
            joined = joined.join(
                lookup.toDF(f"{name}_key", name),
                F.expr(f"{join_key} = {name}_key"),
                "left",
            )

        unigram_sql = f"(coalesce(token_seen[0], 0) + {smoothing.pseudo_count}D)"
        unigram_sql += (
            f" / (coalesce(all_seen[0], 0) + {smoothing.pseudo_count * self.ids.size}D)"
        )
        terms = [f"{1 - 2 * smoothing.side_share}D * u"]
        for side in SIDES:
            discounted_count_sql = f"coalesce({side}_n - {smoothing.discount}D, 0)"
            backoff_mass_sql = (
                f"({side}_seen[1] * {smoothing.discount}D + {smoothing.prior}D)"
            )
            conditional_sql = f"({discounted_count_sql} + {backoff_mass_sql} * u) / ({side}_seen[0] + {smoothing.prior}D)"
            terms.append(f"{smoothing.side_share}D * coalesce({conditional_sql}, u)")
        return joined.selectExpr("*", f"{unigram_sql} AS u").selectExpr(
            *positions.columns, f"{' + '.join(terms)} AS p"
        )

    def predict(self, positions: DataFrame) -> DataFrame:
        """Add ``predicted_id``, the most likely token under snapshot 0, breaking ties by lowest id.

        Each probability is the sum of a left bigram, a right bigram and a unigram term. The highest
        probability is at least the largest single term of any token, so one of its terms must be
        at least a third of that term's maximum. All other tokens are pruned before scoring.
        """
        context_cols = ["left_id", "right_id"]
        contexts = stage(positions.select(*context_cols).distinct(), "contexts")
        unigram_counts = self._frequencies
        frequent_ids = np.flatnonzero(3 * unigram_counts >= unigram_counts.max())
        # Unseen tokens are all equally likely, so only the lowest id needs to be considered.
        frequent_ids = frequent_ids[
            (unigram_counts[frequent_ids] > self.smoothing.pseudo_count)
            | (frequent_ids == unigram_counts.argmax())
        ]
        candidates = contexts.selectExpr(
            "*", f"explode({_int_array_sql(frequent_ids.tolist())}) AS token"
        )
        for side in SIDES:
            discounted_count_sql = f"({side}_n - {self.smoothing.discount}D)"
            top_bigrams = (
                self._pairs(side)
                .selectExpr(
                    "*",
                    f"max({discounted_count_sql}) OVER (PARTITION BY {side}_id) AS best",
                )
                .filter(f"3 * {discounted_count_sql} >= best")
            )
            candidates = candidates.union(
                contexts.join(top_bigrams, f"{side}_id").select(*context_cols, "token")
            )
        argmax_expr = F.expr("max_by(token, struct(p, -token)) AS predicted_id")
        return positions.join(
            stage(
                self.score(candidates).groupBy(*context_cols).agg(argmax_expr),
                "winners",
            ),
            context_cols,
        )

    def encoder(self, embedding_dim: int = 256, seed: int = 0) -> PoolingEncoder:
        """Build an encoder that pools random +/-1 embeddings, using only token identity and frequency."""
        return self.pooling(
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (self.ids.size, embedding_dim)
            )
        )

    def pooling(self, vectors: np.ndarray) -> PoolingEncoder:
        """Build an encoder that mean-pools the ``vectors`` of non-special tokens, weighted by ``pooling_weights``."""
        embedding = np.column_stack(
            [vectors, np.log(self.pooling_weights(vectors.shape[1])[1])]
        )
        embedding[list(self.ids.special), :-1] = 0
        return PoolingEncoder(Weights.of({EMBEDDING_LAYER: embedding}), self.ids.start)

    def pooling_weights(self, embedding_dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unigram probability ``u`` and its pooling weight.

        Very frequent tokens carry little information (Arora et al., 2017), and a classifier cannot
        learn from very rare ones. The weight ``sqrt(u) / (u + 0.5 / embedding_dim)`` favours about
        as many mid-frequency tokens as the embedding can represent.
        """
        unigram_probs = self._frequencies / self._frequencies.sum()
        return unigram_probs, np.sqrt(unigram_probs) / (
            unigram_probs + 0.5 / embedding_dim
        )

    def _pairs(self, side: str) -> DataFrame:
        return self.counts.filter(f"side = '{side}'").selectExpr(
            "snapshot", f"context AS {side}_id", "token", f"n AS {side}_n"
        )

    def _context_key(self, side_sql: str, context_sql: str) -> str:
        """Return SQL that packs snapshot, side and context into one key, which joins faster than three columns."""
        side_index_sql = (
            f"CASE {side_sql} WHEN 'left' THEN 0 WHEN 'right' THEN 1 ELSE 2 END"
        )
        return f"(bigint(snapshot) * 3 + {side_index_sql}) * {self.ids.size + 1} + {context_sql}"

    def _pair_key(self, context_key: str) -> str:
        return f"({context_key}) * {self.ids.size} + token"

    def _totals(self) -> DataFrame:
        """Return observation and distinct token counts per context, per unigram and across all unigrams."""
        subjects_sql = (
            f"IF(side = 'alone', array(token, {self.ids.size}), array(context))"
        )
        totals = (
            self.counts.selectExpr("*", f"explode({subjects_sql}) AS subject")
            .groupBy(F.expr(f"{self._context_key('side', 'subject')} AS key"))
            .agg(F.expr("array(sum(n), count(*)) AS value"))
        )
        return (
            F.broadcast(totals)
            if self.ids.size * len(self.snapshots) <= MAX_BROADCAST_ROWS
            else totals
        )

    @cached_property
    def _frequencies(self) -> np.ndarray:
        """The smoothed unigram count of every token in snapshot 0."""
        unigrams = self.counts.filter("snapshot = 0 AND side = 'alone'").select(
            "token", "n"
        )
        observed = collect_bounded(unigrams, self.ids.size, "the table of token counts")
        counts = np.full(self.ids.size, self.smoothing.pseudo_count)
        counts[observed["token"].to_numpy()] += observed["n"].to_numpy()
        return counts


def _int_array_sql(values: Sequence[int]) -> str:
    return f"CAST(array({', '.join(map(str, values))}) AS array<int>)"


def aggregate_loss(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's scored positions as ``n`` and sum their cross-entropy as ``loss_sum``."""
    return scored.groupBy(*by).agg(
        F.expr("count(p) AS n"), F.expr("coalesce(sum(-ln(p)), 0D) AS loss_sum")
    )


def compute_block_losses(
    blocks: DataFrame, model: NeighbourModel, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and ``loss_sum`` per block. Both are 0 for a block with no selected positions."""
    scored = model.score(explode_selected_positions(blocks, model.ids, keys)).select(
        *keys, "p"
    )
    return aggregate_loss(scored.union(blocks.selectExpr(*keys, "NULL")), keys)
