"""An R-tree for inner product search over the integer vectors of one shard.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger et al., 1997). Within a bounding box, each
coordinate contributes between ``q * low`` and ``q * high`` to the inner product with a query q, so summing
these intervals bounds the scores of all vectors in the box.

Labels act as an extra axis, which is split first. For uniformly distributed high-dimensional data, score
bounds prune few nodes, but label bounds still let a search for one label skip the others.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tonemill.llm.vectors import select_exact_dtype


class RangeQueries(NamedTuple):
    """A batch of searches, where search ``i`` matches ``vectors[query[i]]`` scores in ``[lowest[i], highest[i]]``.

    ``admits`` takes a column of query indices and a row of point indices and returns a mask of eligible pairs.
    ``may_admit`` does the same for nodes, given the query indices and rows of minimum and maximum node labels.
    """

    vectors: np.ndarray
    query: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    admits: Callable[[np.ndarray, np.ndarray], np.ndarray]
    may_admit: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None


class RTree(NamedTuple):
    """An R-tree storing ``points`` in leaf order, their original indices in ``numbers``, and nodes bottom-up.

    A node's bounding box spans ``low`` to ``high``. Its points or child nodes are at indices ``[first, end)``.
    """

    points: np.ndarray
    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least_label: np.ndarray
    greatest_label: np.ndarray
    first: np.ndarray
    end: np.ndarray
    is_leaf: np.ndarray

    @classmethod
    def pack(
        cls,
        points: np.ndarray,
        leaf_size: int,
        fanout: int,
        labels: np.ndarray | None = None,
    ) -> RTree:
        """Bulk-load a tree from at least one point. If ``labels`` is omitted, all points share one label."""
        labels = np.zeros(len(points), np.int8) if labels is None else labels
        indices = _sort_tile_order(points, labels, leaf_size).astype(np.int32)
        points = points[indices].astype(
            np.min_scalar_type(-int(np.abs(points).max()) - 1)
        )
        labels = labels[indices]
        levels, level, offset = (
            [],
            _build_bounding_boxes(
                [points, points, labels, labels], leaf_size, 0, is_leaf=True
            ),
            0,
        )
        while len(level[0]) > 1:
            order = _sort_tile_order(level[0] / 2 + level[1] / 2, level[2], fanout)
            levels.append([values[order] for values in level])
            level = _build_bounding_boxes(levels[-1][:4], fanout, offset, is_leaf=False)
            offset += len(order)
        return cls(points, indices, *map(np.concatenate, zip(*levels, level)))

    def search(
        self, searches: RangeQueries, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` matches per search as arrays of search index, point index and score.

        Traversal is best-first. All searches share one priority queue, so each node is visited at most once.
        A search prunes a node if its labels are ineligible, or if its score bounds are outside the requested
        range or strictly below the k-th best score. Ties go to the lower point index, so a node that could
        equal the k-th best score must still be visited.
        """
        max_abs_coord = max(-int(self.low[-1].min()), int(self.high[-1].max()))
        limit = (
            int(np.abs(searches.vectors).sum(axis=1).max(initial=0)) * max_abs_coord + 1
        )
        dtype = select_exact_dtype(limit + 1)
        sentinel = -limit - 1
        vectors = searches.vectors.astype(dtype)
        min_score, max_score = (
            bound.clip(-limit, limit).astype(dtype)
            for bound in (searches.lowest, searches.highest)
        )
        best_scores = np.full((len(min_score), k), sentinel, dtype)
        best_points = np.zeros((len(min_score), k), np.int32)

        queue = [(0, len(self.low) - 1, np.arange(len(min_score)), max_score)]
        while queue:
            _, node, active, score_bounds = heapq.heappop(queue)
            active = active[score_bounds >= min_score[active]]
            if not len(active):
                continue
            queries, inverse = np.unique(searches.query[active], return_inverse=True)
            entries = slice(self.first[node], self.end[node])
            if not self.is_leaf[node]:
                lower, upper = self._intervals(vectors[queries], entries)
                score_bounds = np.minimum(upper[inverse], max_score[active, None])
                may_match = score_bounds >= np.maximum(
                    lower[inverse], min_score[active, None]
                )
                if searches.may_admit:
                    labels = self.least_label[entries], self.greatest_label[entries]
                    may_match &= searches.may_admit(queries[:, None], *labels)[inverse]
                for child in np.flatnonzero(may_match.any(axis=0)):
                    child_bounds = score_bounds[may_match[:, child], child]
                    heapq.heappush(
                        queue,
                        (
                            -child_bounds.max(),
                            entries.start + child,
                            active[may_match[:, child]],
                            child_bounds,
                        ),
                    )
                continue

            scores = vectors[queries] @ self.points[entries].astype(dtype).T
            # This check prunes most searches before any per-pair filtering.
            has_candidates = scores.max(axis=1)[inverse] >= min_score[active]
            active = active[has_candidates]
            inverse = inverse[has_candidates]
            scores = np.where(
                searches.admits(queries[inverse, None], self.numbers[entries]),
                scores[inverse],
                sentinel,
            )
            in_range = (scores >= min_score[active, None]) & (
                scores <= max_score[active, None]
            )
            has_match = in_range.any(axis=1)
            active = active[has_match]
            scores = np.where(in_range[has_match], scores[has_match], sentinel)
            top_scores, top_indices = _pop_top_k(scores, k, sentinel)
            scores = np.hstack([best_scores[active], top_scores])
            points = np.hstack(
                [best_points[active], self.numbers[entries][top_indices]]
            )
            order = np.lexsort([points, -scores])[:, :k]
            best_scores[active] = np.take_along_axis(scores, order, axis=1)
            best_points[active] = np.take_along_axis(points, order, axis=1)
            min_score[active] = np.maximum(min_score[active], best_scores[active, -1])
        is_found = best_scores > sentinel
        return (
            np.nonzero(is_found)[0],
            best_points[is_found],
            best_scores[is_found].astype(np.int64),
        )

    def _intervals(
        self, vectors: np.ndarray, nodes: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each vector and node."""
        low = self.low[nodes].astype(vectors.dtype).T
        high = self.high[nodes].astype(vectors.dtype).T
        positive = np.maximum(vectors, 0)
        negative = np.minimum(vectors, 0)
        return positive @ low + negative @ high, positive @ high + negative @ low


def _sort_tile_order(
    points: np.ndarray, labels: np.ndarray, capacity: int
) -> np.ndarray:
    """Return indices that group the points into tiles of ``capacity``, in ascending order within each tile.

    Points are split into slabs by label, then recursively along each axis. In high dimensions, slabs shrink to
    a single tile before every axis is used, so the axes with the highest variance are split first.
    """
    axes = np.argsort(-points.std(axis=0), kind="stable")

    def split_slab(rows: np.ndarray, depth: int) -> np.ndarray:
        n_tiles = math.ceil(len(rows) / capacity)
        if n_tiles == 1:
            return np.sort(rows)
        rows = rows[np.argsort(points[rows, axes[depth]], kind="stable")]
        slab_size = capacity * math.ceil(
            n_tiles / math.ceil(n_tiles ** (1 / (len(axes) - depth)))
        )
        return np.concatenate(
            [
                split_slab(rows[i : i + slab_size], depth + 1)
                for i in range(0, len(rows), slab_size)
            ]
        )

    return np.concatenate(
        [split_slab(slab, 0) for slab in _split_into_label_slabs(labels, capacity)]
    )


def _split_into_label_slabs(labels: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Sort row indices by label and split them at tile boundaries. Tiles filled by the same label form one slab.

    Rare labels share slabs of up to sqrt(n_tiles) tiles, keeping both their label and spatial bounds tight.
    """
    rows = np.argsort(labels, kind="stable")
    starts = np.arange(0, len(labels), capacity)
    min_label = labels[rows[starts]]
    max_label = np.maximum.reduceat(labels[rows], starts)
    is_mixed = min_label != max_label
    is_full = np.arange(1, len(starts)) % math.isqrt(len(starts)) == 0
    is_slab_start = np.where(
        is_mixed[:-1] & is_mixed[1:], is_full, min_label[:-1] != max_label[1:]
    )
    return np.split(rows, starts[1:][is_slab_start])


def _build_bounding_boxes(
    bounds: list[np.ndarray], capacity: int, offset: int, is_leaf: bool
) -> list[np.ndarray]:
    """Build one level of bounding boxes, each covering ``capacity`` consecutive entries indexed from ``offset``.

    ``bounds`` holds the entries' low and high corners and their minimum and maximum labels.
    """
    starts = np.arange(0, n_entries := len(bounds[0]), capacity)
    boxes = [
        ufunc.reduceat(values, starts)
        for ufunc, values in zip([np.minimum, np.maximum] * 2, bounds)
    ]
    return [
        *boxes,
        offset + starts,
        offset + np.minimum(starts + capacity, n_entries),
        np.full(len(starts), is_leaf),
    ]


def _pop_top_k(
    scores: np.ndarray, k: int, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and indices (leftmost on ties), overwriting those scores with ``sentinel``."""
    rows = np.arange(len(scores))
    top_scores = np.empty((len(rows), k), scores.dtype)
    top_indices = np.empty((len(rows), k), np.intp)
    for rank in range(k):
        top_indices[:, rank] = scores.argmax(axis=1)
        top_scores[:, rank] = scores[rows, top_indices[:, rank]]
        scores[rows, top_indices[:, rank]] = sentinel
    return top_scores, top_indices
