"""Market regime detection using k-means on the volatility and trend of complete rolling windows."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.numbers import is_finite
from tickloom.operators.features import rolling_features

REGIMES = 3
# The fit has converged when a pass over all windows would move no centre farther than this.
TOLERANCE = 1e-3

_CELL_WIDTH = 0.05
_RESTARTS = 12
# Convergence can only fail when points differ by no more than floating-point rounding.
_MAX_PASSES = 50
_SEED = 0

Point = tuple[float, float]


def compute_regime_features(
    bars: DataFrame, lookback: int = settings.LOOKBACK
) -> DataFrame:
    """Compute the clustering features for each complete window of positive closes.

    ``spread`` is the log-scaled standard deviation in basis points of the mean. ``trend`` is the
    efficiency ratio: the absolute net price change divided by the sum of absolute changes.
    """
    closes = F.col("past_30")
    abs_diffs = F.zip_with(
        F.slice(closes, 1, lookback - 1),
        F.slice(closes, 2, lookback - 1),
        lambda prev, curr: F.abs(curr - prev),
    )
    path_length = F.aggregate(abs_diffs, F.lit(0.0), lambda acc, x: acc + x)
    net_change = F.abs(F.element_at(closes, -1) - F.element_at(closes, 1))
    return rolling_features(bars.filter(F.col("close") > 0), lookback).select(
        "symbol",
        "event_ts",
        F.log10(1 + 10_000 * F.col("vol_30") / F.col("sma_30")).alias("spread"),
        F.zeroifnull(F.try_divide(net_change, path_length)).alias("trend"),
    )


def fit_regimes(features: DataFrame, num_regimes: int = REGIMES) -> DataFrame:
    """Fit the cluster centres, numbered by ascending spread.

    Fewer than ``num_regimes`` centres are returned only if there are fewer distinct points.

    Both features are bounded, so binning them yields a few thousand grid cells regardless of data
    size. Several k-means restarts on the cell means give a cheap, reproducible initialisation.
    Lloyd iterations over all of ``features``, usually one or two, then remove the binning error.
    """
    features = features.filter(is_finite(F.col("spread") + F.col("trend")))
    cell_keys = [
        F.floor(F.col(col_name) / _CELL_WIDTH) for col_name in ("spread", "trend")
    ]
    cells = (
        features.groupBy(*cell_keys)
        .agg(F.avg("spread"), F.avg("trend"), F.count("*"))
        .collect()
    )
    cell_stats = np.array([row[-3:] for row in sorted(cells)])
    centres = []
    if cells:
        centres = _refine_centres(
            features,
            _initialise_centres(cell_stats[:, :2], cell_stats[:, 2], num_regimes),
            num_regimes,
        )

    centre_array = F.array(*_centre_structs(sorted(centres)))
    typed_array = centre_array.cast(
        "array<struct<regime int, centre_spread double, centre_trend double>>"
    )
    return features.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(typed_array)
    )


def _refine_centres(
    features: DataFrame, centres: list[Point], num_regimes: int
) -> list[Point]:
    for _ in range(_MAX_PASSES):
        updated = _lloyd_pass(features, centres, num_regimes)
        if (
            len(updated) == len(centres)
            and max(map(math.dist, updated, centres)) <= TOLERANCE
        ):
            return centres
        centres = updated
    raise RuntimeError(f"the regimes have not settled after {_MAX_PASSES} passes")


def label_regimes(features: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the ``regime`` and coordinates of each window's nearest centre."""
    points = [
        (row.centre_spread, row.centre_trend) for row in sorted(centres.collect())
    ]
    nearest = _nearest_centre(points or [(math.nan, math.nan)]).dropFields("distance")
    labelled = features.withColumn("nearest", F.when(F.lit(bool(points)), nearest))
    return labelled.select(*features.columns, "nearest.centre.*")


def _centre_structs(centres: list[Point]) -> list[Column]:
    return [
        F.struct(
            F.lit(regime).alias("regime"),
            F.lit(spread).alias("centre_spread"),
            F.lit(trend).alias("centre_trend"),
        )
        for regime, (spread, trend) in enumerate(centres)
    ]


def _nearest_centre(centres: list[Point]) -> Column:
    candidates = [
        F.struct(
            F.hypot(F.col("spread") - spread, F.col("trend") - trend).alias("distance"),
            centre.alias("centre"),
        )
        for (spread, trend), centre in zip(centres, _centre_structs(centres))
    ]
    return F.array_min(F.array(*candidates))


def _lloyd_pass(
    features: DataFrame, centres: list[Point], num_regimes: int
) -> list[Point]:
    """Update each centre to its cluster mean, splitting the widest cluster if there are too few."""
    point = F.struct("spread", "trend")
    clusters = sorted(
        features.groupBy(_nearest_centre(centres)["centre"]["regime"])
        .agg(
            F.struct(F.avg("spread"), F.avg("trend")).alias("mean"),
            F.min(point).alias("least"),
            F.max(point).alias("greatest"),
        )
        .collect()
    )
    widest = max(
        clusters, key=lambda cluster: math.dist(cluster.least, cluster.greatest)
    )
    if len(clusters) == num_regimes or widest.least == widest.greatest:
        return [tuple(cluster.mean) for cluster in clusters]
    other_centres = [
        tuple(cluster.mean) for cluster in clusters if cluster is not widest
    ]
    return [*other_centres, tuple(widest.least), tuple(widest.greatest)]


def _initialise_centres(
    points: np.ndarray, weights: np.ndarray, num_regimes: int
) -> list[Point]:
    rng = np.random.default_rng(_SEED)
    num_clusters = min(num_regimes, len(points))
    runs = [
        _weighted_k_means(points, weights, num_clusters, rng) for _ in range(_RESTARTS)
    ]
    _, centres = min(runs, key=lambda run: run[0])
    return [tuple(centre) for centre in centres.tolist()]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialisation and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, seeding_weights = np.empty((0, 2)), weights
    for _ in range(count):
        centres = np.vstack(
            [centres, rng.choice(points, p=seeding_weights / seeding_weights.sum())]
        )
        seeding_weights = weights * squared_distances(centres).min(axis=1)

    cost = math.inf
    while (new_cost := weights @ squared_distances(centres).min(axis=1)) < cost:
        cost, labels = new_cost, squared_distances(centres).argmin(axis=1)
        masks = [labels == cluster for cluster in np.unique(labels)]
        centres = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in masks]
        )
    return cost, centres
