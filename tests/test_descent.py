from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tonemill.config import HeadConfig
from tonemill.functions.draws import draw
from tonemill.models.arrays import to_lists, to_matrix, to_packed
from tonemill.models.head import HeadObjective, init_head
from tonemill.operators import vector_sums

CONFIG = HeadConfig(epochs=2, steps_per_epoch=4)
OBJECTIVE = HeadObjective(dropout=0.3)
N_EXAMPLES = 400
# Batch numbers per optimizer step: the 32-row batches that start in each quarter of the rows.
STEPS = [range(0, 4), range(4, 7), range(7, 10), range(10, 13)]


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(N_EXAMPLES, 5))
    batch_nos = np.column_stack(
        [rng.permutation(N_EXAMPLES) // 32 for _ in range(CONFIG.epochs)]
    )
    columns = {
        "split": ["train"] * N_EXAMPLES,
        "split_pos": np.arange(N_EXAMPLES),
        "label": (features[:, 0] > 0).astype(int),
    }
    return pa.record_batch(
        columns | {"features": to_lists(features), "batch_nos": to_lists(batch_nos)}
    )


@pytest.fixture(scope="module")
def plain_adam(spark, examples):
    """Return the weights from a reference Adam implementation using the same steps and dropout."""
    weights = init_head(5, 8, 0)
    first_moment = 0
    second_moment = 0
    t = 0
    for epoch in range(CONFIG.epochs):
        noise = (
            spark.range(N_EXAMPLES)
            .select(draw(f"dropout:{epoch}", CONFIG.seed, "id"))
            .toArrow()[0]
            .to_numpy()
        )
        for step in STEPS:
            step_mask = np.isin(to_matrix(examples["batch_nos"], 2)[:, epoch], step)
            gradient = weights.zeros()
            OBJECTIVE.run(
                weights, examples.filter(step_mask), gradient, noise[step_mask]
            )
            mean_grad = gradient.flat / step_mask.sum()
            t = t + 1
            first_moment = 0.9 * first_moment + 0.1 * mean_grad
            second_moment = 0.999 * second_moment + 0.001 * mean_grad**2
            weights.flat -= (
                CONFIG.learning_rate
                * first_moment
                / (1 - 0.9**t)
                / (np.sqrt(second_moment / (1 - 0.999**t)) + 1e-8)
            )
    return weights.flat


def test_head_gradient_matches_finite_differences(examples):
    weights = init_head(5, 8, 0)
    noise = np.arange(N_EXAMPLES) << 40
    gradient = weights.zeros()
    OBJECTIVE.run(weights, examples, gradient, noise)

    def compute_loss(delta):
        return OBJECTIVE.run(
            weights.like(weights.flat + delta), examples, noise=noise
        ).loss_sum.sum()

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-7
        for delta in 1e-7 * np.eye(len(weights.flat))
    ]
    np.testing.assert_allclose(gradient.flat, numerical_gradient, atol=1e-5)


def test_tree_aggregation_sums_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_sums, "MAX_COLLECTED_NUMBERS", 1)
    monkeypatch.setattr(vector_sums, "SLICE_LENGTH", 4)
    vectors = np.arange(1500.0).reshape(150, 10)
    batches = [
        batch
        for part, vector in enumerate(vectors)
        for batch in vector_sums.to_slices(part, vector)
    ]
    total = vector_sums.add_up(
        spark.createDataFrame(pa.Table.from_batches(batches)), 150, 10
    )
    assert (total == vectors.sum(axis=0)).all()


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_packed_rows_round_trip_after_slicing(dtype):
    matrix = np.arange(15, dtype=dtype).reshape(5, 3)
    assert (to_matrix(to_packed(matrix).slice(2, 2), 3) == matrix[2:4]).all()
