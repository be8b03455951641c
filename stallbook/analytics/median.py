"""Weighted geometric median of points on a sphere, for use inside a Spark task."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100_000
_NUM_RESTARTS = 6
_COINCIDENCE_TOLERANCE = 1e-12
_GRADIENT_TOLERANCE = 1e-6


def spherical_median(
    coords_deg: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return the weighted geometric median of (lat, lng) rows as (lat, lng, mean angular distance).

    The minimum is unique if all rows lie within 45 degrees of one point. Otherwise there may be
    local minima, so the search restarts from the highest-weight points and best coarse grid points.
    """
    if (coords_deg == coords_deg[0]).all():
        return float(coords_deg[0, 0]), float(coords_deg[0, 1]), 0.0
    points, weights = _to_unit_vectors(coords_deg), weights / weights.sum()

    def cost(estimate: np.ndarray) -> float:
        return _mean_angle(estimate, points, weights)

    top_weighted = points[np.argsort(-weights, kind="stable")[:_NUM_RESTARTS]]
    if (points @ top_weighted[0]).min() > np.cos(np.pi / 4):
        centroid = weights @ points
        seeds = [top_weighted[0], centroid / np.linalg.norm(centroid)]
    else:
        grid = _to_unit_vectors(np.mgrid[-80:81:20, -180:180:20].reshape(2, -1).T)
        seeds = [*top_weighted, *sorted(grid, key=cost)[:_NUM_RESTARTS]]
    x, y, z = best = min(
        (_run_weiszfeld(seed, points, weights) for seed in seeds), key=cost
    )
    lat, lng = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    return float(lat), float(lng), cost(best)


def _run_weiszfeld(
    estimate: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run Weiszfeld's algorithm, using the Vardi-Zhang (2000) step for an estimate on a data point.

    The step doubles while the cost decreases, to avoid slow convergence between two clusters of
    similar weight.
    """
    for _ in range(_MAX_ITERATIONS):
        angles, directions = _angles_and_directions(estimate, points)
        noncoincident = angles > _COINCIDENCE_TOLERANCE
        neg_gradient = weights[noncoincident] @ directions[noncoincident]
        gradient_norm = np.linalg.norm(neg_gradient)
        residual = gradient_norm - weights[~noncoincident].sum()
        if residual < _GRADIENT_TOLERANCE:
            return estimate
        previous, best_cost = estimate, weights @ angles
        step = residual / (weights[noncoincident] / angles[noncoincident]).sum()
        while True:
            candidate = previous * np.cos(step) + neg_gradient / gradient_norm * np.sin(
                step
            )
            candidate /= np.linalg.norm(candidate)
            cost = _mean_angle(candidate, points, weights)
            if cost >= best_cost:
                break
            estimate = candidate
            best_cost = cost
            step = 2 * step
        if estimate is previous:
            return estimate
    raise ArithmeticError("The search for a depot site did not converge")


def _mean_angle(origin: np.ndarray, points: np.ndarray, weights: np.ndarray) -> float:
    return float(weights @ _angles_and_directions(origin, points)[0])


def _angles_and_directions(
    origin: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the angular distance and unit tangent vector from `origin` to each point."""
    cosines = points @ origin
    tangents = points - np.outer(cosines, origin)
    sines = np.linalg.norm(tangents, axis=1)
    return (
        np.arctan2(sines, cosines),
        tangents / np.maximum(sines, _COINCIDENCE_TOLERANCE)[:, None],
    )


def _to_unit_vectors(coords_deg: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(coords_deg).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
