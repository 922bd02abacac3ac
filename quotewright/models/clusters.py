"""Cluster the months of all symbols into volatility regimes with k-means.

A single initialization can converge to a poor local optimum, and each restart would cost many passes over the data.
The restarts therefore run on a coarse histogram of the points, and only the best result is refined on the full data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from quotewright.functions.expressions import literal, aliased_columns
from quotewright.runtime import checkpoint

N_REGIMES = 4
MIN_MONTH_RETURNS = 15

_FEATURE_EXPRS = {
    "z_level": "ln(realized_vol)",
    "z_jump": "jump_share",
    "z_downside": "downside_share",
}
# The histogram has four bins per standard deviation near the mean and wider bins in the tails, at most 25 per axis.
_GRID_CELL_SQL = "greatest(-12, least(12, floor(4 * asinh({}))))"
_N_STARTS = 30
_MAX_ITERATIONS = 50
_CONVERGENCE_FRACTION = 0.98


def _standardize(points: DataFrame) -> DataFrame:
    stats = points.selectExpr(
        *(
            f"struct(avg({z}), if(min({z}) < max({z}), stddev_pop({z}), 0))"
            for z in _FEATURE_EXPRS
        )
    )
    z_score_exprs = (
        (
            f"({z} - {literal(mean)}) / {literal(stddev)} AS {z}"
            if stddev
            else f"0D AS {z}"
        )
        for z, (mean, stddev) in zip(_FEATURE_EXPRS, stats.first())
    )
    return points.selectExpr("symbol", "month", *z_score_exprs)


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialization and return the cost and centroids."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((centroids[:, :, None] - points.T) ** 2).sum(axis=1)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=0)
    for _ in range(_MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=0)
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        prev_centroids, centroids = (
            centroids,
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return weights @ squared_distances(centroids).min(axis=0), centroids


def _init_centroids(points: DataFrame, k: int) -> list:
    histogram = points.groupBy(
        *aliased_columns(
            **{f"cell_{z}": _GRID_CELL_SQL.format(z) for z in _FEATURE_EXPRS}
        )
    )
    rows = histogram.agg(
        *aliased_columns(**{z: f"avg({z})" for z in _FEATURE_EXPRS}, n="count(*)")
    ).collect()
    if not rows:
        return []
    bins = np.array(sorted(rows), dtype=float, order="F")
    runs = (
        _run_weighted_kmeans(bins[:, len(_FEATURE_EXPRS) : -1], bins[:, -1], k, seed)
        for seed in range(_N_STARTS)
    )
    return list(min(runs, key=lambda run: run[0])[1])


def _nearest(centroids: list) -> str:
    def squared_distance(centroid) -> str:
        return " + ".join(
            f"({z} - {literal(c)}) * ({z} - {literal(c)})"
            for z, c in zip(_FEATURE_EXPRS, centroid)
        )

    candidates = (
        f"struct({squared_distance(centroid)} AS distance, {i} AS id)"
        for i, centroid in enumerate(centroids)
    )
    return f"array_min(array({', '.join(candidates)}))"


def _refine_centroids(points: DataFrame, centroids: list, k: int) -> list:
    """Run Lloyd's algorithm until the assignments converge and return the centroids ordered by mean volatility level."""
    point_expr = f"array({', '.join(_FEATURE_EXPRS)})"
    mean_expr = f"array({', '.join(f'avg({z})' for z in _FEATURE_EXPRS)})"
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        aggregations = aliased_columns(
            n="count(*)",
            stayed=f"count_if(id = {_nearest(prev_centroids or centroids)}.id)",
            mean=mean_expr,
            outlier=f"max(struct(distance, {point_expr} AS point))",
        )
        assigned = points.selectExpr("*", f"inline(array({_nearest(centroids)}))")
        clusters = sorted(
            assigned.groupBy("id").agg(*aggregations).collect(),
            key=lambda cluster: cluster.mean,
        )
        outlier = max(cluster.outlier for cluster in clusters)
        can_split = len(clusters) < k and outlier.distance > 1e-24
        converged = sum(
            cluster.stayed for cluster in clusters
        ) >= _CONVERGENCE_FRACTION * sum(cluster.n for cluster in clusters)
        if (
            prev_centroids
            and converged
            and not can_split
            and len(prev_centroids) == len(clusters)
        ):
            break
        prev_centroids = [centroids[cluster.id] for cluster in clusters]
        centroids = [cluster.mean for cluster in clusters] + (
            [outlier.point] if can_split else []
        )
    return prev_centroids


def volatility_regime_clusters(diagnostics: DataFrame, k: int = N_REGIMES) -> DataFrame:
    """Cluster months with enough returns on their standardized volatility level, jump share and downside share.

    Regimes are numbered in ascending order of volatility level.
    """
    months = diagnostics.filter(
        f"n_returns >= {MIN_MONTH_RETURNS} AND realized_vol > 0"
    )
    points = _standardize(
        checkpoint(months.select("symbol", "month", *aliased_columns(**_FEATURE_EXPRS)))
    )
    centroids = _init_centroids(points, k)
    regime_expr = (
        f"{_nearest(_refine_centroids(points, centroids, k))}.id" if centroids else "0"
    )
    return points.selectExpr("*", f"{regime_expr} AS regime")
