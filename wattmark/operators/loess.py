"""Locally weighted regression (Cleveland, Journal of the American Statistical Association, 1979).

The fitted value at each position comes from a linear regression on its nearest neighbours, with
weights that decay to zero at the farthest neighbour.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.operators.per_series import apply_per_series

BANDWIDTH = Fraction(3, 10)
EPSILON = 1e-9
OUTLIER_WEIGHT = 1e-12
POSITIONS_PER_BLOCK = 128


def loess_trend(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    bandwidth: Fraction = BANDWIDTH,
    robust_iterations: int = 2,
) -> DataFrame:
    """Fit a robust LOESS curve per series. Each must fit in one task's memory, as daily data does.

    Args:
        bandwidth: Fraction of a series' points used in each local regression.
        robust_iterations: Number of refits that downweight points with large residuals.

    Returns:
        One row per series and distinct `x`, with its fitted `trend` and `point_count`.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf[y].to_numpy()
        xs, inverse, counts = np.unique(pdf[x], return_inverse=True, return_counts=True)
        blocks = _neighbourhood_weights(xs, xs, counts, bandwidth)
        robust_weights = np.ones(len(values))
        for _ in range(robust_iterations + 1):
            weights = np.bincount(inverse, robust_weights)
            sums = np.bincount(inverse, robust_weights * values)
            trend = _fit_local_lines(blocks, xs, weights, sums)
            abs_residuals = np.abs(values - trend[inverse])
            median_residual = np.median(abs_residuals)
            if median_residual < EPSILON:
                break
            scaled = abs_residuals / (6 * median_residual)
            robust_weights = np.where(scaled < 1, (1 - scaled**2) ** 2, OUTLIER_WEIGHT)
        return pd.DataFrame({x: xs, "trend": trend, "point_count": counts})

    valid_df = df.select(*by, x, y).dropna(subset=[x, y])
    return apply_per_series(
        valid_df, by, [x, y], fit, f"`{x}` double, trend double, point_count long"
    )


def fit_pooled_curve(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    bandwidth: Fraction = BANDWIDTH,
    min_points: int = 30,
) -> DataFrame:
    """Fit a LOESS curve to groups of any size, where `x` is a rounded, low-cardinality measure.

    Spark pre-aggregates the points to a count and sum per `x`, which are sufficient statistics for
    the local regressions. Returns one row for each integer `position` that at least `min_points`
    points round to, with its `point_count` and fitted `trend`.
    """

    def fit(histogram: pd.DataFrame) -> pd.DataFrame | None:
        xs, counts, sums = (histogram[name].to_numpy() for name in (x, "count", "sum"))
        bin_sizes = histogram["count"].groupby(np.floor(xs + 0.5)).sum()
        bin_sizes = bin_sizes[bin_sizes >= min_points]
        if bin_sizes.empty:
            return None
        grid = bin_sizes.index.to_numpy()
        trend = _fit_local_lines(
            _neighbourhood_weights(grid, xs, counts, bandwidth), xs, counts, sums
        )
        return pd.DataFrame(
            {"position": grid, "point_count": bin_sizes.to_numpy(), "trend": trend}
        )

    histograms_df = (
        df.dropna(subset=[x, y])
        .groupBy(*by, x)
        .agg(F.count("*").alias("count"), F.sum(y).alias("sum"))
    )
    return apply_per_series(
        histograms_df, by, [x], fit, "position long, point_count long, trend double"
    )


class _WeightBlock(NamedTuple):
    """Consecutive grid positions, a mask of their neighbouring `xs`, and the kernel weights."""

    positions: np.ndarray
    near: np.ndarray
    kernel: np.ndarray


def _neighbourhood_weights(
    grid: np.ndarray, xs: np.ndarray, counts: np.ndarray, bandwidth: Fraction
) -> list[_WeightBlock]:
    """Compute kernel weights on the sorted, distinct `xs` within range of each block of `grid`."""
    radii = _neighbourhood_radius(grid, xs, counts, bandwidth)
    blocks = []
    for start in range(0, len(grid), POSITIONS_PER_BLOCK):
        positions, radius = (
            values[start : start + POSITIONS_PER_BLOCK] for values in (grid, radii)
        )
        low = (positions - radius).min()
        high = (positions + radius).max()
        in_range = (low - EPSILON <= xs) & (xs <= high + EPSILON)
        kernel = _tricube(np.abs(xs[in_range] - positions[:, None]), radius[:, None])
        blocks.append(_WeightBlock(positions, in_range, kernel))
    return blocks


def _neighbourhood_radius(
    grid: np.ndarray, xs: np.ndarray, counts: np.ndarray, bandwidth: Fraction
) -> np.ndarray:
    """Return the distance from each grid position to the farthest of its nearest neighbours.

    The neighbours are contiguous in sorted order. Of the windows starting at a distinct `x`, the
    smallest radius comes from one of the two whose midpoints bracket the position.
    """
    cum_counts = np.cumsum(counts)
    total = int(cum_counts[-1])
    num_neighbours = min(total, max(2, int(total * bandwidth)))
    end_indices = np.searchsorted(cum_counts, cum_counts - counts + num_neighbours)
    lows = xs[end_indices < len(xs)]
    highs = xs[end_indices[end_indices < len(xs)]]
    right_window = np.searchsorted(lows + highs, 2 * grid)
    windows = np.clip([right_window - 1, right_window], 0, len(lows) - 1)
    return np.maximum(grid - lows[windows], highs[windows] - grid).min(axis=0)


def _fit_local_lines(
    blocks: list[_WeightBlock], xs: np.ndarray, weights: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the fitted value at each position, given the total weight and weighted `y` per `x`."""
    fitted = []
    for positions, in_range, kernel in blocks:
        x = xs[in_range]
        weight = weights[in_range]
        weighted_y = sums[in_range]
        total_weight = kernel @ weight
        mean_x = kernel @ (weight * x) / total_weight
        mean_y = kernel @ weighted_y / total_weight
        centred = x - mean_x[:, None]
        weighted_dx = kernel * centred
        variance = (weighted_dx * centred) @ weight / total_weight
        covariance = (
            weighted_dx @ weighted_y - mean_y * (weighted_dx @ weight)
        ) / total_weight
        slope = np.where(
            variance < EPSILON, 0.0, covariance / np.maximum(variance, EPSILON)
        )
        fitted.append(mean_y + slope * (positions - mean_x))
    return np.concatenate(fitted)


def _tricube(distance: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Compute tricube weights. If no point is inside the radius, boundary points get weight 1."""
    scaled = np.minimum(distance / np.maximum(radius, EPSILON), 1)
    decay = 1 - scaled * scaled * scaled
    kernel = decay * decay * decay
    on_boundary = distance.min(axis=1) >= radius[:, 0] - EPSILON
    kernel[on_boundary] = distance[on_boundary] <= radius[on_boundary] + EPSILON
    return kernel
