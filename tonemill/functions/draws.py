"""Deterministic, hash-based random values.

Each value is a hash of a seed and a row key. Unlike ``rand()``, the result is stable across
repartitioning and task retries.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_BITS = 64
MIN_DRAW = -(1 << 63)
# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
SPLITMIX_CONSTANTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def draw(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniform 64-bit integer. Distinct values of a single integer key never collide."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys)


def uniform(stream_seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return uniform values in [0, 1) at the given positions of the seeded SplitMix64 streams."""
    bits = stream_seeds + positions.astype(np.uint64) * SPLITMIX_CONSTANTS[0]
    bits = (bits ^ (bits >> 30)) * SPLITMIX_CONSTANTS[1]
    bits = (bits ^ (bits >> 27)) * SPLITMIX_CONSTANTS[2]
    return ((bits ^ (bits >> 31)) >> 11) * 2.0**-53


def feistel_permutation_sql(index: str, width: str, height: str, key: str) -> str:
    """Return SQL for a pseudorandom permutation of ``0 .. width * height - 1``; larger indices are unchanged.

    Uses a Feistel network (Black and Rogaway, 2002). Indices are laid out on a grid, and three rounds
    rotate its columns, rows and columns again, each by an offset derived from ``key``.
    """

    def round_offset_sql(round_no: int, coordinate: str) -> str:
        return f"shiftrightunsigned(xxhash64({key} ^ (({coordinate}) * 3 + {round_no})), 2)"

    row = f"{index} DIV {width}"
    column = f"{index} % {width}"
    row = f"({row} + {round_offset_sql(0, column)}) % {height}"
    column = f"({column} + {round_offset_sql(1, row)}) % {width}"
    row = f"({row} + {round_offset_sql(2, column)}) % {height}"
    return f"IF({index} < {width} * {height}, {row} * {width} + {column}, {index})"
