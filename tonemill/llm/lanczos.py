"""Golub-Kahan-Lanczos bidiagonalisation of a tall, row-distributed matrix X.

Each step computes a left vector u from X v, and the next right vector v from X^T u. Both are fully
reorthogonalised, and their norms form a small bidiagonal matrix whose singular values and right
singular vectors converge to those of X.

A left vector has one entry per row, so it is never materialized: it is represented by the weights w with
u = X w, and each task recomputes its own partition of u. This is stable only for a well-conditioned
matrix, so X is augmented with a multiple of the identity, as in damped LSQR (Paige and Saunders, 1982).
Damping preserves the right singular vectors and adds a constant to the squared singular values.
"""

from collections.abc import Callable

import numpy as np

# A residual below this fraction of the largest singular value is treated as rounding error.
CONVERGENCE_TOLERANCE = 1e-14
# A squared singular value below this fraction of the total sum of squares is numerically zero.
ZERO_TOLERANCE = 1e-11

# Maps w to (squared norm of u, X^T u), where u = X w, in a single pass over the rows.
MatrixProductFn = Callable[[np.ndarray], tuple[float, np.ndarray]]


def compute_truncated_svd(
    product_fn: MatrixProductFn, n_cols: int, sum_squares: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` squared singular values in descending order, and their right singular vectors as rows.

    ``sum_squares`` is the squared Frobenius norm of X. A single start vector finds only one copy of a
    repeated singular value; further copies emerge from restarts and rounding error. Converged results are
    therefore accepted only when the remaining sum of squares rules out a larger value, or once the
    iteration count has doubled.
    """
    rng = np.random.default_rng(0)
    damping = sum_squares / n_cols
    right_basis = weights = back_projections = np.empty((0, n_cols))
    alphas = []
    betas = []
    next_v = rng.normal(size=n_cols)
    last_unconverged_step = 0
    for step in range(1, n_cols + 1):
        right_basis = np.vstack([right_basis, next_v / np.linalg.norm(next_v)])
        w = _orthogonalize(right_basis[-1], weights, back_projections)
        squared_norm, back_projection = product_fn(w)
        alphas.append(np.sqrt(squared_norm + damping * w @ w))
        weights = np.vstack([weights, w / alphas[-1]])
        back_projections = np.vstack(
            [back_projections, (back_projection + damping * w) / alphas[-1]]
        )

        left, singular_values, right = np.linalg.svd(
            np.diag(alphas) + np.diag(betas, 1)
        )
        squared_values = singular_values**2 - damping
        n_found = min(
            k, np.count_nonzero(squared_values > ZERO_TOLERANCE * sum_squares)
        )
        next_v = _orthogonalize(back_projections[-1], right_basis, right_basis)
        betas.append(np.linalg.norm(next_v))
        if betas[-1] <= CONVERGENCE_TOLERANCE * singular_values[0]:
            betas[-1], next_v = 0.0, _orthogonalize(
                rng.normal(size=n_cols), right_basis, right_basis
            )

        cutoff = squared_values[k - 1] if n_found == k else ZERO_TOLERANCE * sum_squares
        if (
            betas[-1] * np.abs(left[-1, :n_found])
            > CONVERGENCE_TOLERANCE * singular_values[0]
        ).any():
            last_unconverged_step = step
        elif (
            sum_squares - squared_values.sum() <= cutoff
            or n_found == k
            and step > 2 * max(last_unconverged_step, k)
        ):
            break
    return squared_values[:n_found], right[:n_found] @ right_basis


def _orthogonalize(
    vector: np.ndarray, basis: np.ndarray, dual_basis: np.ndarray
) -> np.ndarray:
    """Project out ``basis`` using coefficients from ``dual_basis``. Two passes leave only rounding error."""
    for _ in range(2):
        vector = vector - (dual_basis @ vector) @ basis
    return vector
