"""Brute-force reference implementations for validating the distributed models."""

import numpy as np


def fit_linear_regression(
    features: np.ndarray, target: np.ndarray
) -> list[float | None]:
    """Fit ordinary least squares and return the intercept, coefficients and R-squared."""
    design = np.column_stack([np.ones(len(target)), features])
    solution, _, rank, _ = np.linalg.lstsq(design, target)
    if rank < design.shape[1]:
        return [None] * (design.shape[1] + 1)
    if len(set(target)) == 1:
        return [*solution.tolist(), None]
    return [
        *solution.tolist(),
        float(1 - np.var(target - design @ solution) / np.var(target)),
    ]


def fit_panel_regression(
    rows: list[tuple], min_variation: float
) -> tuple[int, int, float | None]:
    """Fit a two-way fixed effects model to (unit, period, x, y) rows.

    Return the row count, the unit count and the coefficient of x (None if not identifiable).
    """
    units, periods, x, y = map(np.array, zip(*rows))
    indicators = (
        np.hstack([factor[:, None] == np.unique(factor) for factor in (units, periods)])
        * 1.0
    )
    residuals = x - indicators @ np.linalg.lstsq(indicators, x)[0]
    effect = float(np.linalg.lstsq(np.column_stack([x, indicators]), y)[0][0])
    is_identifiable = residuals @ residuals >= min_variation
    return len(rows), len(set(units)), effect if is_identifiable else None


def assert_valid_clusters(rows: list[tuple], k: int) -> None:
    """Validate cluster IDs, centroid distances and convergence of (point, cluster, distance) rows."""
    if not rows:
        return
    distinct_points = {point for point, _, _ in rows}
    assert len({(point, cluster) for point, cluster, _ in rows}) == len(distinct_points)
    points, clusters, distances = map(np.array, zip(*rows))
    assert set(clusters) == set(range(min(k, len(distinct_points))))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in sorted(set(clusters))]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = centroid_distances[np.arange(len(rows)), clusters]
    assert np.allclose(distances, assigned_distances, rtol=0, atol=1e-12)
    assert np.mean(assigned_distances <= centroid_distances.min(axis=1) + 1e-15) >= 0.99
