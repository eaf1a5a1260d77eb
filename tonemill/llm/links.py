"""Summarize a tile's matching pairs as connected components and link counts instead of emitting every pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def links_schema(members_df: DataFrame) -> str:
    node_type = members_df.schema["node"].dataType.simpleString()
    return f"node {node_type}, root {node_type}, n_links long"


class TileLinks:
    """Tracks links among a tile's members, which are sorted by ``node`` and each represent ``copies`` rows."""

    def __init__(self, members: pa.RecordBatch):
        self._nodes = members["node"]
        self._copies = members["copies"].to_numpy()
        self._n_links = np.zeros(len(members), np.int64)
        self._root = np.arange(len(members))

    def unconnected(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that are not yet in the same connected component as ``row``."""
        return candidates[self._root[candidates] != self._root[row]]

    def add(self, row: int, linked_rows: np.ndarray) -> None:
        self._n_links[row] += self._copies[linked_rows].sum()
        self._n_links[linked_rows] += self._copies[row]
        roots = np.unique(self._root[np.append(linked_rows, row)])
        if len(roots) > 1:
            self._root[np.isin(self._root, roots)] = roots[0]

    def report(self) -> pa.RecordBatch:
        """Return each linked node with its ``root`` (the smallest node in its component) and ``n_links``."""
        columns = {
            "node": self._nodes,
            "root": self._nodes.take(self._root),
            "n_links": self._n_links,
        }
        return pa.record_batch(columns).filter(self._n_links > 0)
