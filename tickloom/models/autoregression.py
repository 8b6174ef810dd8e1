"""A linear autoregressive model of returns, pooled across all symbols."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.scans import with_bounded_windows, lag_periods

LAGS = 5
# Regressors are numerically collinear if their scaled Gram matrix has an eigenvalue below this.
_SINGULAR_TOLERANCE = 1e-12


def build_lagged_examples(returns: DataFrame, lags: int = LAGS) -> DataFrame:
    """Add ``lag_1`` onwards, keeping rows with a return in each of the prior ``lags`` seconds."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"lag_{k}": lag_periods("log_return", k, window) for k in range(1, lags + 1)
        }

    return with_bounded_windows(returns, build_lag_columns, behind=lags).filter(
        F.col(f"lag_{lags}").isNotNull()
    )


def fit_autoregression(returns: DataFrame, lags: int = LAGS) -> DataFrame:
    """Fit by ordinary least squares, returning one ``coefficient`` per ``lag`` (0 = intercept).

    A single aggregation computes the normal equations, whose size depends only on ``lags``. If
    they have no unique solution, the coefficients and ``rmse`` are null.
    """
    terms = [
        F.lit(1.0),
        *[F.col(f"lag_{k}") for k in range(1, lags + 1)],
        F.col("log_return"),
    ]
    product_sums = [
        F.zeroifnull(F.sum(a * b)) for a, b in combinations_with_replacement(terms, 2)
    ]
    upper = np.zeros((len(terms), len(terms)))
    upper[np.triu_indices(len(terms))] = (
        build_lagged_examples(returns, lags).agg(*product_sums).first()
    )
    moments = upper + np.triu(upper, 1).T

    coefficients, rmse = _solve_normal_equations(moments)
    return returns.sparkSession.range(0, 1, numPartitions=1).select(
        F.posexplode(F.lit(coefficients).cast("array<double>")).alias(
            "lag", "coefficient"
        ),
        F.lit(int(moments[0, 0])).cast("bigint").alias("examples"),
        F.lit(rmse).cast("double").alias("rmse"),
    )


def _solve_normal_equations(
    moments: np.ndarray,
) -> tuple[list[float | None], float | None]:
    gram = moments[:-1, :-1]
    cross_products = moments[:-1, -1]
    norms = np.sqrt(np.diag(gram))
    scaled_gram = gram / np.outer(norms, norms) if norms.all() else np.zeros_like(gram)
    if np.linalg.eigvalsh(scaled_gram)[0] < _SINGULAR_TOLERANCE:
        return [None] * len(gram), None
    coefficients = np.linalg.solve(scaled_gram, cross_products / norms) / norms
    sse = max(0.0, moments[-1, -1] - coefficients @ cross_products)
    return coefficients.tolist(), math.sqrt(sse / moments[0, 0])


def score_autoregression(returns: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the per-symbol RMSE of a fitted ``model`` and of a naive zero-return baseline."""
    intercept, *weights = [row.coefficient for row in model.orderBy("lag").collect()]
    terms = (F.col(f"lag_{k}") * weight for k, weight in enumerate(weights, start=1))
    actual = F.col("log_return")
    residual = actual - sum(terms, F.lit(intercept).cast("double"))
    return (
        build_lagged_examples(returns, len(weights))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("examples"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            F.sqrt(F.avg(actual * actual)).alias("naive_rmse"),
        )
    )
