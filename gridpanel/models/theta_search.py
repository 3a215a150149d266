"""Two-pass grid search for the moving-average coefficient that minimises the squared error.

Each pass over the data evaluates many thetas, and the error is smooth in ``artanh(theta)``. The
coarse pass samples the full range at Chebyshev nodes and locates the minima of the interpolating
polynomial. The fine pass samples around those minima, resolving the best theta to about eight
digits. An iterative optimiser would need one pass per step and could converge to a local minimum.
"""

from collections.abc import Mapping

import numpy as np
from numpy.polynomial import Chebyshev

THETA_LIMIT = 0.99

_RANGE = float(np.arctanh(THETA_LIMIT))
_WIDE_POINTS, _CLOSE_POINTS = 25, 9
_FINE_SEARCH_RADIUS = 0.125

# Refine a local minimum if its estimated error is within this relative margin of the lowest.
_CANDIDATE_MARGIN = 0.01


def _theta_grid(lower: float, upper: float, num_points: int) -> np.ndarray:
    nodes = np.sin(np.pi / 2 * np.linspace(-1, 1, num_points))
    return np.round(np.tanh((lower + upper) / 2 + (upper - lower) / 2 * nodes), 14)


def _find_minima(
    thetas: np.ndarray, errors: Mapping[float, float]
) -> list[tuple[float, float]]:
    """Return ``(error, theta)`` at each minimum of the interpolating polynomial, lowest first."""
    nodes = np.arctanh(thetas)
    log_errors = np.log([max(errors[theta], np.finfo(float).tiny) for theta in thetas])
    polynomial = Chebyshev.fit(nodes, log_errors, len(nodes) - 1)
    roots = polynomial.deriv().roots()
    real_roots = np.sort(roots[roots.imag == 0].real)
    points = np.concatenate(
        [
            nodes[:1],
            real_roots[(nodes[0] < real_roots) & (real_roots < nodes[-1])],
            nodes[-1:],
        ]
    )
    values = np.concatenate([[np.inf], polynomial(points), [np.inf]])
    minima = points[(values[1:-1] <= values[:-2]) & (values[1:-1] <= values[2:])]
    return sorted(
        (float(np.exp(polynomial(point))), round(float(np.tanh(point)), 14))
        for point in minima
    )


def coarse_grid() -> np.ndarray:
    """Return the first-pass thetas, including 0 and both bounds."""
    return _theta_grid(-_RANGE, _RANGE, _WIDE_POINTS)


def fine_grid(errors: Mapping[float, float]) -> np.ndarray:
    """Build second-pass thetas from first-pass errors: a grid per candidate minimum, then 0."""
    if not errors[0.0]:
        return np.zeros(1)
    minima = _find_minima(coarse_grid(), errors)
    candidates = [
        np.arctanh(theta)
        for error, theta in minima
        if error <= minima[0][0] * (1 + _CANDIDATE_MARGIN)
    ]
    grids = [
        _theta_grid(
            max(center - _FINE_SEARCH_RADIUS, -_RANGE),
            min(center + _FINE_SEARCH_RADIUS, _RANGE),
            _CLOSE_POINTS,
        )
        for center in candidates
    ]
    return np.concatenate([*grids, [0.0]])


def best_theta(
    thetas: np.ndarray, errors: Mapping[float, float]
) -> tuple[float, float]:
    """Return the minimum error and its theta, given the `fine_grid` thetas and their errors."""
    grids = np.reshape(thetas[:-1], (-1, _CLOSE_POINTS))
    return min([(errors[0.0], 0.0), *(_find_minima(grid, errors)[0] for grid in grids)])
