import numpy as np
import pytest

from tests.helpers import assert_matches_sql, assert_rows
from tests.llm import embeddings
from tonemill.llm import quantised, queries
from tonemill.llm.near_vectors import CosineJoinConfig, find_near_duplicate_vectors


def brute_force_near_duplicates(rows, dim):
    matrix = np.array(
        [
            vector if embeddings.is_valid_vector(vector, dim) else [0] * dim
            for _, vector, _ in rows
        ],
        float,
    )
    unit_vectors = matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
    )
    reachable = adjacency = (unit_vectors @ unit_vectors.T >= 0.9) | np.eye(
        len(rows), dtype=bool
    )
    while not np.array_equal(
        reachable, next_reachable := reachable.astype(float) @ reachable > 0
    ):
        reachable = next_reachable
    for (vec_id, *_), neighbours, component in zip(rows, adjacency, reachable):
        min_id = min(
            (
                row[0]
                for row, is_member in zip(rows, component)
                if is_member and row[0] is not None
            ),
            default=None,
        )
        yield vec_id, int(neighbours.sum()) - 1, min_id, vec_id == min_id


def test_edge_case_rows_match_brute_force(spark):
    rows = [*embeddings.awkward(), (600, [3e38] * embeddings.EMBEDDING_DIM, 0)]
    assert_rows(
        find_near_duplicate_vectors(embeddings.make_embeddings_df(spark, rows)),
        brute_force_near_duplicates(rows, embeddings.EMBEDDING_DIM),
    )


@pytest.mark.parametrize("n_blocks", [4, 5])
def test_cluster_near_threshold_matches_brute_force_across_blocks_and_waves(
    spark, n_blocks
):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + 0.29 * rng.normal(size=(200, 32))
    rows = embeddings.numbered(
        np.vstack([rng.normal(size=(300, 32)), cluster, cluster[:100]])
    )
    config = CosineJoinConfig(block_bytes=500 * 32 // n_blocks + 1, gaps_per_wave=2)
    expected = list(brute_force_near_duplicates(rows, 32))
    assert 0.1 < sum(row[1] for row in expected) / 300**2 < 0.9
    assert_rows(
        find_near_duplicate_vectors(embeddings.make_embeddings_df(spark, rows), config),
        expected,
    )


def test_cosine_threshold_is_inclusive_and_exact(spark):
    rows = [
        (1, [1.0, 0, 0, 0], 0),
        (2, [9.0, 3, 3, 1], 0),
        (3, [9.0, -3, -3, -1.000001], 0),
    ]
    result_df = find_near_duplicate_vectors(embeddings.make_embeddings_df(spark, rows))
    assert_rows(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        find_near_duplicate_vectors(embeddings.make_embeddings_df(spark, [])), []
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.vector_components(spark, small_dir),
        queries.VECTOR_COMPONENTS_SQL,
        small_dir,
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, 0.9), (8, 0.005), (8, 0.9), (1500, 0.1)]
)
def test_quantisation_bounds_hold_and_leave_few_pairs_to_verify(
    monkeypatch, width, threshold
):
    monkeypatch.setattr(quantised, "PATCH_ROWS", 50)
    monkeypatch.setattr(quantised, "PATCH_COLUMNS", 70)
    vectors = np.random.default_rng(0).standard_cauchy((300, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b, is_certain = map(
        np.concatenate,
        zip(
            *quantised.iter_candidate_pairs(
                quantised.quantise(vectors), None, threshold
            )
        ),
    )
    true_pairs = set(
        zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)))
    )
    assert set(zip(a[is_certain], b[is_certain])) <= true_pairs <= set(
        zip(a, b)
    ) and len(set(zip(a, b))) == len(a)
    assert width > 64 or np.count_nonzero(~is_certain) < 0.05 * 300 * 299 / 2
