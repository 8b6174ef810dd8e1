"""Per-symbol GARCH(1,1), fitted by a grid search that runs on all blocks in parallel.

With the long-run variance ``V`` fixed at the mean squared return (variance targeting), the
conditional variance is ``V + alpha * excess``, where ``excess`` is the sum of past ``r * r - V``
terms, decayed by ``beta`` per step. This recurrence is linear and independent of ``alpha``, so a
block's initial state is just one value per ``beta`` (see ``operators.recurrences``).
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.messages import evaluate_once
from tickloom.operators.recurrences import (
    compute_block_start_states,
    pack_blocks,
    make_block_udf,
)
from tickloom.session import get_parallelism
from tickloom.sources.scratch import materialise

MIN_RETURNS = 100

# Candidate (alpha, beta) pairs in hundredths: every multiple of 0.05, plus finer steps in the range
# typical of market data (small alpha, large beta). alpha + beta is at most 0.99.
_GRID = [
    (alpha, beta)
    for alpha in sorted({*range(0, 100, 5), 1, 2, 3, 4, 7})
    for beta in sorted({*range(0, 100, 5), 88, 92, 94, 96, 97, 98})
    if alpha + beta <= 99 and (alpha > 0 or beta == 0)
]
_ALPHAS, _BETAS = np.array(_GRID).T / 100
_DISTINCT_BETAS, _BETA_INDEX = np.unique(_BETAS, return_inverse=True)


def fit_garch(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Return each symbol's best ``alpha`` and ``beta``, their ``loss`` and next-step volatility.

    The loss is the mean of ``ln(v) + r * r / v``, the Gaussian deviance. Gaps between returns are
    ignored. Symbols with fewer than ``min_returns`` returns, or only zero returns, are omitted.
    """
    values = F.col("points.value")
    sum_of_squares = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
    blocks = materialise(
        pack_blocks(returns, "log_return").select(
            "symbol",
            "block",
            values.alias("returns"),
            F.size(values).alias("count"),
            sum_of_squares.alias("squares"),
        )
    )
    # This window processes only two values per block. Including the block in the join key avoids
    # skew by keeping a high-volume symbol's returns distributed across many tasks.
    symbol_window = Window.partitionBy("symbol")
    return_count = F.sum("count").over(symbol_window)
    totals = blocks.select(
        "symbol",
        "block",
        return_count.alias("return_count"),
        (F.sum("squares").over(symbol_window) / return_count).alias("long_variance"),
    ).filter((F.col("return_count") >= min_returns) & (F.col("long_variance") > 0))
    blocks = blocks.join(totals, ["symbol", "block"])

    summary_udf = make_block_udf(
        _summarise_block, "struct<count int, excess array<double>>"
    )
    summaries = blocks.withColumn("summary", summary_udf("returns", "long_variance"))
    states = compute_block_start_states(
        summaries, _advance_excess_variance, "array<double>"
    )

    loss_udf = make_block_udf(
        _block_losses, "struct<loss array<double>, variance array<double>>"
    )
    scores = F.posexplode(F.arrays_zip("scores.loss", "scores.variance"))
    symbol_cols = ["symbol", "return_count", "long_variance"]
    candidates = (
        blocks.join(states, ["symbol", "block"])
        .repartition(get_parallelism(returns.sparkSession), "symbol", "block")
        .withColumn(
            "scores", evaluate_once(loss_udf("returns", "long_variance", "state"))
        )
        .select(*symbol_cols, "block", scores.alias("candidate", "score"))
        .groupBy("symbol", "candidate")
        .agg(
            *[F.max(col_name).alias(col_name) for col_name in symbol_cols[1:]],
            F.sum("score.loss").alias("loss"),
            F.max_by("score.variance", "block").alias("variance"),
        )
    )
    best = F.min(F.struct("loss", "candidate", "variance", *symbol_cols[1:])).alias(
        "best"
    )
    return (
        candidates.groupBy("symbol")
        .agg(best)
        .select("symbol", "best.*")
        .select(
            *symbol_cols,
            F.get(F.lit(_ALPHAS), "candidate").alias("alpha"),
            F.get(F.lit(_BETAS), "candidate").alias("beta"),
            (F.col("loss") / F.col("return_count")).alias("loss"),
            F.sqrt("variance").alias("next_vol"),
        )
    )


def _summarise_block(returns: np.ndarray, long_variance: float) -> dict:
    """Return a block's length and its final excess per beta, assuming a zero initial state."""
    lags = np.arange(len(returns))[::-1]
    excess = _DISTINCT_BETAS[:, None] ** lags @ (returns**2 - long_variance)
    return {"count": len(returns), "excess": excess}


def _advance_excess_variance(excess: np.ndarray | None, block: dict) -> np.ndarray:
    decayed_excess = (
        0.0 if excess is None else excess * _DISTINCT_BETAS ** block["count"]
    )
    return decayed_excess + np.array(block["excess"])


def _block_losses(
    returns: np.ndarray, long_variance: float, entering: np.ndarray | None
) -> dict:
    """Return the block's total loss and next-step variance for each candidate."""
    squared_returns = returns**2
    excess = np.zeros((len(returns) + 1, len(_DISTINCT_BETAS)))
    excess[0] = 0.0 if entering is None else entering
    excess[1:] = (squared_returns - long_variance)[:, None]
    # Prefix sum with exponential decay (Hillis-Steele scan): each pass doubles the rows covered.
    stride = 1
    while stride < len(excess):
        excess[stride:] += _DISTINCT_BETAS**stride * excess[:-stride]
        stride *= 2
    variance = long_variance + _ALPHAS * excess[:, _BETA_INDEX]
    fitted_variance = variance[:-1]
    loss = (np.log(fitted_variance) + squared_returns[:, None] / fitted_variance).sum(
        axis=0
    )
    return {"loss": loss, "variance": variance[-1].copy()}
