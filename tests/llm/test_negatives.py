import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.helpers import assert_rows
from tests.llm import embeddings
from tonemill.llm import negatives
from tonemill.llm.negatives import MiningConfig, mine_hard_negatives
from tonemill.llm.rtree import RTree, RangeQueries
from tonemill.operators.selection import top_per_group

MULTI_WAVE_CONFIG = MiningConfig(
    shard_numbers=200, block_anchors=8, blocks_per_wave=2, leaf_size=3, fanout=2
)
PRESEARCH_CONFIG = MiningConfig(shard_numbers=40, leaf_size=3, fanout=2)


def brute_force_negatives(rows, dim):
    points = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, label) and embeddings.is_valid_vector(vector, dim)
    ]
    for anchor_id, anchor, anchor_label in (
        point for point in points if point[0] % 10 == 0
    ):
        ranked = sorted(
            (-math.sumprod(anchor, vector), vec_id, label)
            for vec_id, vector, label in points
        )
        positives = [
            (-score, vec_id)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        candidates = [
            (-score, vec_id) for score, vec_id, label in ranked if label != anchor_label
        ]
        for pos_score, positive_id in positives[:5]:
            hard_negatives = [
                (score, vec_id)
                for score, vec_id in candidates
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (score, negative_id) in enumerate(hard_negatives[:3], 1):
                yield anchor_id, positive_id, rank, negative_id, pos_score, score


def run_mining(spark, rows, config=MiningConfig()):
    return mine_hard_negatives(
        embeddings.make_embeddings_df(spark, rows), F.expr("vec_id % 10 = 0"), config
    )


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MULTI_WAVE_CONFIG, PRESEARCH_CONFIG]
)
def test_edge_case_rows_match_brute_force(spark, mining):
    expected = list(
        brute_force_negatives(embeddings.awkward(), embeddings.EMBEDDING_DIM)
    )
    assert len(expected) > 200
    assert_rows(run_mining(spark, embeddings.awkward(), mining), expected)


def test_score_range_is_inclusive_and_out_of_range_vectors_are_excluded(spark):
    values = {
        0: (1, 0),
        1: (100, 0),
        2: (-100, 0),
        3: (96, 1),
        4: (95, 1),
        5: (50, 1),
        6: (49, 1),
        7: (-70, 1),
    }
    rows = [(vec_id, [value / 256], label) for vec_id, (value, label) in values.items()]
    assert_rows(
        run_mining(spark, [*rows, (8, [1e30], 0)]),
        [(0, 1, 1, 4, 100, 95), (0, 1, 2, 5, 100, 50)],
    )


def test_empty_input_returns_no_triplets(spark):
    assert_rows(run_mining(spark, []), [])


@pytest.mark.parametrize(
    ("width", "largest"), [(1, 3), (3, 2), (20, 100), (4, 10**5), (2, 10**9)]
)
def test_rtree_search_matches_full_scan_with_ties_and_large_scores(width, largest):
    rng = np.random.default_rng(width)
    points, vectors = (
        rng.integers(-largest, largest + 1, (n, width)) for n in (700, 30)
    )
    scores = vectors @ points.T
    query_ids = np.arange(90) // 3
    bounds = np.sort(scores[query_ids[:, None], rng.integers(0, 700, (90, 2))])
    range_queries = RangeQueries(
        vectors, query_ids, *bounds.T, lambda query, point: (query + point) % 3 > 0
    )
    expected = []
    for range_id, (query_id, (low, high)) in enumerate(zip(query_ids, bounds)):
        candidates = [
            (-score, point)
            for point, score in enumerate(scores[query_id])
            if (query_id + point) % 3
        ]
        matches = [match for match in candidates if low <= -match[0] <= high]
        expected += [(range_id, point, -score) for score, point in sorted(matches)[:4]]
    assert list(zip(*RTree.pack(points, 7, 3).search(range_queries, 4))) == expected


@pytest.mark.parametrize("highest", [10**9, 0])
def test_rtree_prunes_nodes_outside_score_range_or_below_top_k(highest):
    tree = RTree.pack(np.random.default_rng(0).integers(-999, 999, (65_536, 2)), 16, 16)
    scored_ids = []

    def accept_all(query_ids, point_ids):
        scored_ids.extend(point_ids)
        return True

    range_queries = RangeQueries(
        np.array([[3, -5]]),
        np.array([0]),
        np.array([-(10**9)]),
        np.array([highest]),
        accept_all,
    )
    assert len(tree.search(range_queries, 3)[0]) == 3
    assert len(scored_ids) < 65_536 / 25


@pytest.mark.parametrize("n_labels", [10, 100, 5000])
def test_label_filter_prunes_most_nodes_in_high_dimensions(n_labels):
    rng, scored_ids = np.random.default_rng(0), []
    points = rng.integers(-99, 99, (16_384, 64))
    labels = rng.permutation(16_384) % n_labels

    def has_same_label(query_ids, point_ids):
        scored_ids.extend(point_ids)
        return labels[point_ids] == labels[query_ids]

    def is_label_in_range(query_ids, min_label, max_label):
        return (min_label <= labels[query_ids]) & (labels[query_ids] <= max_label)

    range_queries = RangeQueries(
        points[:1],
        np.array([0]),
        np.array([-(10**9)]),
        np.array([10**9]),
        has_same_label,
        is_label_in_range,
    )
    expected = sorted(
        np.flatnonzero(labels == labels[0]), key=lambda i: -points[i] @ points[0]
    )[:3]
    assert (
        RTree.pack(points, 128, 16, labels).search(range_queries, 3)[1].tolist()
        == expected
    )
    assert len(scored_ids) < 16_384 / 5


def test_skewed_and_negative_labels_match_brute_force(spark):
    rng = np.random.default_rng(1)
    labels = np.where(rng.random(900) < 0.4, 7, rng.zipf(1.3, 900) % 200 - 3).tolist()
    rows = [
        (vec_id, vector, labels[vec_id])
        for vec_id, vector, _ in embeddings.numbered(rng.normal(size=(900, 4)))
    ]
    expected = list(brute_force_negatives(rows, 4))
    assert len(expected) > 500
    assert_rows(
        run_mining(
            spark, rows, MiningConfig(shard_numbers=2000, leaf_size=5, fanout=3)
        ),
        expected,
    )


def test_presearch_prunes_candidates_from_most_shards(spark, monkeypatch):
    def observed_top_per_group(matches_df, *args):
        observations.append(Observation())
        return top_per_group(
            matches_df.observe(observations[-1], F.count("*").alias("n")), *args
        )

    observations = []
    rows = embeddings.numbered(np.random.default_rng(2).normal(size=(2000, 4)))
    monkeypatch.setattr(negatives, "top_per_group", observed_top_per_group)
    assert_rows(
        run_mining(spark, rows, MiningConfig(shard_numbers=126)),
        list(brute_force_negatives(rows, 4)),
    )
    n_anchors = 200
    n_shards = 64
    matches_per_search = 5 + 5 * 3
    assert (
        0
        < sum(obs.get["n"] for obs in observations)
        <= n_anchors * matches_per_search * 2 * math.sqrt(n_shards)
    )
