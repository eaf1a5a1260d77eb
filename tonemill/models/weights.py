"""Model parameters and their conversion to and from Arrow tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonemill.models.arrays import to_lists, to_matrix


class Weights(Mapping[str, np.ndarray]):
    """Maps layer names to matrices with one row per unit: its weights followed by its bias.

    The layers are views of the vector ``flat``, so an optimizer can update them all at once.
    """

    def __init__(self, shapes: dict[str, tuple[int, int]], flat: np.ndarray):
        self.shapes = shapes
        self.flat = flat
        self._layers = {}
        offset = 0
        for name, (units, columns) in shapes.items():
            self._layers[name] = flat[offset : offset + units * columns].reshape(
                units, columns
            )
            offset += units * columns

    @classmethod
    def of(cls, layers: Mapping[str, np.ndarray], dtype: type = np.float64) -> Weights:
        """Build weights by copying separate layers into one flat vector."""
        names = sorted(layers)
        flat = np.concatenate([layers[name].ravel() for name in names], dtype=dtype)
        return cls({name: layers[name].shape for name in names}, flat)

    @classmethod
    def from_table(cls, table: pa.Table, dtype: type = np.float64) -> Weights:
        """Load from a table with ``layer``, ``unit_no``, ``weights`` and ``bias`` columns."""
        if table.num_rows == 0:
            raise ValueError("the model has no weights")
        layers = {}
        for name in table["layer"].unique().to_pylist():
            units = table.filter(pc.equal(table["layer"], name)).sort_by("unit_no")
            rows = units["weights"].combine_chunks()
            widths = rows.value_lengths().unique().to_pylist()
            if len(widths) != 1 or not np.array_equal(
                units["unit_no"], np.arange(len(rows))
            ):
                raise ValueError(
                    f"layer {name!r} has missing units or rows of unequal length"
                )
            layers[name] = np.column_stack(
                [to_matrix(rows, widths[0]), units["bias"].to_numpy()]
            )
        return cls.of(layers, dtype)

    def to_table(self) -> pa.Table:
        """Serialize to a table with the schema that ``from_table`` expects."""
        return pa.concat_tables(
            pa.table(
                {
                    "layer": pa.repeat(name, len(layer)),
                    "unit_no": np.arange(len(layer)),
                    "weights": to_lists(layer[:, :-1]),
                    "bias": layer[:, -1],
                }
            )
            for name, layer in self.items()
        )

    def like(self, flat: np.ndarray) -> Weights:
        """Return weights with the same layer shapes, backed by ``flat``."""
        return Weights(self.shapes, flat)

    def copy(self) -> Weights:
        return self.like(self.flat.copy())

    def zeros(self) -> Weights:
        return self.like(np.zeros_like(self.flat))

    def __getitem__(self, name: str) -> np.ndarray:
        return self._layers[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._layers)

    def __len__(self) -> int:
        return len(self._layers)

    def __reduce__(self) -> tuple:
        return Weights, (self.shapes, self.flat)


def linear(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Apply a linear layer to each row of ``inputs``."""
    return inputs @ layer[:, :-1].T + layer[:, -1]


def add_linear_gradient(
    gradient: np.ndarray, inputs: np.ndarray, d_outputs: np.ndarray
) -> None:
    """Accumulate a linear layer's gradient in place, given its inputs and output gradient."""
    gradient[:, :-1] += d_outputs.T @ inputs
    gradient[:, -1] += d_outputs.sum(axis=0)
