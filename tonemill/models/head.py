"""Binary sentiment classification head: linear, ReLU, dropout, linear."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tonemill.models.arrays import to_matrix
from tonemill.models.objective import RowResults, dropout_scale, softmax_loss
from tonemill.models.weights import Weights, add_linear_gradient, linear

HIDDEN, OUTPUT = "pre_classifier", "classifier"


def init_head(width: int, hidden_units: int, seed: int) -> Weights:
    """Initialize the head's weights uniformly at random within ``+/- 1 / sqrt(fan_in)``."""
    rng = np.random.default_rng(seed)

    def init_layer(units: int, fan_in: int) -> np.ndarray:
        return rng.uniform(-1, 1, (units, fan_in + 1)) / np.sqrt(fan_in)

    return Weights.of(
        {HIDDEN: init_layer(hidden_units, width), OUTPUT: init_layer(2, hidden_units)}
    )


def extract_head(model: Weights) -> Weights:
    """Extract the head layers from a full model."""
    if HIDDEN not in model or OUTPUT not in model:
        raise ValueError("the model has no sentiment head")
    return Weights.of({name: model[name] for name in (HIDDEN, OUTPUT)})


def get_input_width(head: Weights) -> int:
    """Return the head's input dimension."""
    return head[HIDDEN].shape[1] - 1


def compute_head_logits(head: Weights, features: np.ndarray) -> np.ndarray:
    """Compute the two class logits for each row.

    ``einsum`` sums each row's terms in a fixed order, unlike a BLAS product. Identical texts therefore
    get bit-identical scores, regardless of the other rows in the batch.
    """

    def apply_layer(name: str, inputs: np.ndarray) -> np.ndarray:
        return np.einsum("ri,ui->ru", inputs, head[name][:, :-1]) + head[name][:, -1]

    return apply_layer(
        OUTPUT,
        np.maximum(apply_layer(HIDDEN, features.astype(np.float64, copy=False)), 0),
    )


@dataclass(frozen=True)
class HeadObjective:
    """Cross-entropy objective for training the head on frozen ``features``."""

    dropout: float = 0.0
    columns = ("features", "label")

    def prepare(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows

    def run(
        self,
        weights: Weights,
        rows: pa.RecordBatch,
        gradient: Weights | None = None,
        noise: np.ndarray | None = None,
    ) -> RowResults:
        features = to_matrix(rows["features"], get_input_width(weights)).astype(
            weights.flat.dtype, copy=False
        )
        hidden = linear(weights[HIDDEN], features)
        activation_mask = (hidden > 0) * dropout_scale(
            hidden.shape[1], self.dropout, noise
        )
        hidden *= activation_mask
        loss, correct, d_logits = softmax_loss(
            linear(weights[OUTPUT], hidden), rows["label"].to_numpy()
        )
        if gradient is not None:
            add_linear_gradient(gradient[OUTPUT], hidden, d_logits)
            add_linear_gradient(
                gradient[HIDDEN],
                features,
                d_logits @ weights[OUTPUT][:, :-1] * activation_mask,
            )
        return RowResults(loss, correct, np.ones(len(rows), np.int64))
