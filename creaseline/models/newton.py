"""Newton's method for low-dimensional problems where each objective call may run a Spark job.

The objective is vectorised over a matrix with one point per row, so each iteration needs only two
calls: one for the finite differences and one for the line search.
"""

from collections.abc import Callable
from itertools import product

import numpy as np

Objective = Callable[[np.ndarray], np.ndarray]

_DIFFERENCE_STEP = 2e-4
_STEP_LENGTHS = 2.0 ** np.arange(-24, 4)
_MIN_IMPROVEMENT = 1e-14


def estimate_derivatives(
    objective: Objective, point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian at `point`, using central differences."""
    n_params = len(point)
    step = _DIFFERENCE_STEP * np.maximum(1.0, np.abs(point))
    step_vectors = np.diag(step)
    offsets = [
        a * u + b * v
        for a, b, u, v in product((1, -1), (1, -1), step_vectors, step_vectors)
    ]
    (f_pp, f_pm), (f_mp, f_mm) = objective(point + offsets).reshape(
        2, 2, n_params, n_params
    )
    gradient = (f_pp - f_mm).diagonal() / (4 * step)
    hessian = (f_pp - f_pm - f_mp + f_mm) / (4 * np.outer(step, step))
    return f_pm[0, 0], gradient, hessian


def minimize(
    objective: Objective, initial_points: np.ndarray, max_iter: int = 200
) -> tuple[np.ndarray, bool]:
    """Minimise from the best initial point. Return the final point and whether it converged."""

    def select_best(points: np.ndarray) -> tuple[np.ndarray, float]:
        values = np.nan_to_num(objective(points), nan=np.inf)
        return points[values.argmin()], values.min()

    point, _ = select_best(initial_points)
    for _ in range(max_iter):
        value, gradient, hessian = estimate_derivatives(objective, point)
        if not np.isfinite(hessian).all():
            break
        eigvals, eigvecs = np.linalg.eigh(hessian)
        # Absolute eigenvalues guarantee a descent direction. Also searching along the eigenvector
        # with the smallest eigenvalue escapes saddle points.
        newton_step = -eigvecs @ (
            eigvecs.T @ gradient / np.maximum(np.abs(eigvals), 1e-12)
        )
        directions = np.array([newton_step, eigvecs[:, 0], -eigvecs[:, 0]])
        steps = np.multiply.outer(_STEP_LENGTHS, directions).reshape(-1, len(point))
        trial_point, trial_value = select_best(point + steps)
        if value - trial_value < _MIN_IMPROVEMENT:
            return point, True
        point = trial_point
    return point, False
