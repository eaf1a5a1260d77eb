"""Cosine similarity bounds from int8-quantised vectors.

A unit vector is stored as ``scale * code``, with ``error`` holding the norm of the residual. By the
Cauchy-Schwarz inequality, the dot product of two quantised vectors differs from the true cosine by at
most ``error_a + error_b + error_a * error_b``. The integer dot products themselves are exact.
"""

from collections.abc import Iterator

import numpy as np

from tonemill.llm.vectors import select_exact_dtype

MAX_CODE = 127
# Added to every error to cover its own float32 rounding and any rounding in the bounds.
ROUNDING_TOLERANCE = 1e-6
# Dot products are computed in tiles that fit in the CPU cache.
PATCH_ROWS, PATCH_COLUMNS = 256, 2048


def code_dtype(dim: int) -> np.dtype:
    return np.dtype([("scale", "<f4"), ("error", "<f4"), ("code", "i1", (dim,))])


def quantise(vectors: np.ndarray) -> np.ndarray:
    """Normalise and quantise each row into a ``code_dtype`` record. Rows must be non-zero."""
    unit_vectors = _rescale_rows(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    quantised = np.empty(len(unit_vectors), code_dtype(unit_vectors.shape[1]))
    quantised["scale"] = np.abs(unit_vectors).max(axis=1) / MAX_CODE
    scales = quantised["scale"].astype(np.float64)[:, None]
    quantised["code"] = np.rint(unit_vectors / scales)
    quantised["error"] = (
        np.linalg.norm(unit_vectors - scales * quantised["code"], axis=1)
        + ROUNDING_TOLERANCE
    )
    return quantised


def iter_candidate_pairs(
    left: np.ndarray, right: np.ndarray | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per tile, the index pairs whose cosine may reach ``threshold`` and a mask of guaranteed matches.

    If ``right`` is None, self-join ``left`` and yield each pair once.
    """
    is_self_join, right = right is None, left if right is None else right
    dtype = select_exact_dtype(left["code"].shape[1] * MAX_CODE**2)
    scale_a, error_a, scale_b, error_b = (
        side[name].astype(np.float64)
        for side in (left, right)
        for name in ("scale", "error")
    )
    left_codes = left["code"].astype(dtype)
    for first_column in range(0, len(right), PATCH_COLUMNS):
        columns = slice(first_column, first_column + PATCH_COLUMNS)
        right_codes = right["code"][columns].astype(dtype).T
        # Minimum dot product a row needs to match any of these columns; this check prunes most rows.
        cutoff = threshold - _cosine_error_bound(error_a, error_b[columns].max())
        min_product = (
            cutoff
            / scale_a
            / np.where(cutoff > 0, scale_b[columns].max(), scale_b[columns].min())
            - 1
        )
        for first_row in range(
            0, min(len(left), columns.stop) if is_self_join else len(left), PATCH_ROWS
        ):
            rows = slice(first_row, first_row + PATCH_ROWS)
            products = left_codes[rows] @ right_codes
            candidates = np.flatnonzero(products.max(axis=1) >= min_product[rows])
            if not len(candidates):
                continue
            row, col = np.nonzero(
                products[candidates] >= min_product[rows][candidates, None]
            )
            a = first_row + candidates[row]
            b = first_column + col
            estimate = products[candidates[row], col] * scale_a[a] * scale_b[b]
            margin = _cosine_error_bound(error_a[a], error_b[b])
            is_candidate = (estimate + margin >= threshold) & (
                a < b if is_self_join else True
            )
            yield a[is_candidate], b[is_candidate], (estimate - margin >= threshold)[
                is_candidate
            ]


def rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of corresponding rows in double precision."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (left * right).sum(axis=1) / np.sqrt(
        np.square(left).sum(axis=1) * np.square(right).sum(axis=1)
    )


def _cosine_error_bound(error_a: np.ndarray, error_b: np.ndarray) -> np.ndarray:
    return error_a + error_b + error_a * error_b


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
