"""Price forecasts: one independent model per history, fitted in parallel over all rows.

A history that cannot be fitted never fails the job. A null history yields an empty forecast; one
that is too short, has non-finite values or fails to fit yields a forecast of NaNs. The status and
message columns report the cause.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.messages import evaluate_once
from tickloom.functions.numbers import all_finite
from tickloom.models.arima import forecast_batch
from tickloom.models.outliers import replace_outliers
from tickloom.operators.bars import closing_bars
from tickloom.operators.features import rolling_features
from tickloom.schemas import FORECAST_FIELDS
from tickloom.session import register_pickle_by_value, get_parallelism
from tickloom.settings import AnalysisConfig

_FIT_SCHEMA = "struct<forecast array<double>, p int, d int, q int, error string>"
# Chunk size: large enough to amortise NumPy's overhead, small enough to stay in the CPU cache.
_VALUES_PER_CHUNK = 1 << 16
_VALIDATION_ERRORS = {
    "missing": "the history is null",
    "short": f"the history has fewer than {settings.MIN_HISTORY} values",
    "not_finite": "the history holds a null, NaN or infinite value",
}


def history_status(history: Column) -> Column:
    """Validate a history for fitting, returning ``missing``, ``short``, ``not_finite`` or ``ok``."""
    return (
        F.when(history.isNull(), "missing")
        .when(F.size(history) < settings.MIN_HISTORY, "short")
        .when(~all_finite(history), "not_finite")
        .otherwise("ok")
    )


def _nan_forecast(history: Column, horizon: int) -> Column:
    return F.array_repeat(
        F.lit(math.nan), F.when(history.isNull(), 0).otherwise(horizon)
    )


def drift_value(history: Column, step: Column | int) -> Column:
    """Extrapolate a history ``step`` periods ahead using its average change per period."""
    first = F.element_at(history, 1)
    last = F.element_at(history, -1)
    return last + F.lit(step) * (last - first) / (F.size(history) - 1)


def drift_forecast(history: Column, horizon: int = settings.HORIZON) -> Column:
    """Compute the baseline ARIMA(0,1,0) forecast with drift, exactly and entirely in the JVM."""
    steps = F.sequence(F.lit(1), F.lit(horizon))
    forecast = F.transform(steps, lambda step: drift_value(history, step))
    return F.when(history_status(history) == "ok", forecast).otherwise(
        _nan_forecast(history, horizon)
    )


def with_arima_forecast(
    rows: DataFrame,
    history_col: str = "past_30",
    horizon: int = settings.HORIZON,
    *,
    clean: bool = True,
) -> DataFrame:
    """Add ``forecast``, ``arima_order`` (p, d, q; null without a fit) and fit status columns.

    ``input_status`` is the ``history_status``. ``forecast_status`` is the same, or ``failed`` if a
    valid history produced no finite forecast. Unless it is ``ok``, ``message`` gives the cause.

    If ``clean`` is set, ``replace_outliers`` is applied before fitting. This suits closes from a
    raw feed, where one outlier trade would dominate the fit. Disable it when the spikes are real.

    Fitting is CPU-intensive relative to input size, so rows are first repartitioned round-robin
    instead of being partitioned by size or by symbol.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, not {horizon}")
    register_pickle_by_value()

    def fit(histories: pa.Array) -> pa.Array:
        return _fit_histories(histories, horizon, clean)

    history = F.col(history_col)
    fit_result = F.arrow_udf(fit, _FIT_SCHEMA)(
        F.when(F.col("input_status") == "ok", history)
    )
    forecast = F.col("_fit.forecast")
    status = F.col("input_status")
    error = F.col("_fit.error")
    validation_error = F.map_from_arrays(
        F.lit(list(_VALIDATION_ERRORS)), F.lit(list(_VALIDATION_ERRORS.values()))
    )[status]
    return (
        rows.repartition(get_parallelism(rows.sparkSession))
        .withColumn("input_status", history_status(history))
        .withColumn("_fit", evaluate_once(fit_result))
        .withColumns(
            {
                "forecast": F.coalesce(forecast, _nan_forecast(history, horizon)),
                "arima_order": F.when(
                    forecast.isNotNull(), F.struct("_fit.p", "_fit.d", "_fit.q")
                ),
                "forecast_status": F.when(error.isNull(), status).otherwise("failed"),
                "message": F.coalesce(error, validation_error),
            }
        )
        .drop("_fit")
    )


def _fit_histories(histories: pa.Array, horizon: int, clean: bool) -> pa.Array:
    """Fit an Arrow batch of histories, bucketed by length into padded matrices."""
    lengths = pc.list_value_length(histories).fill_null(0).to_numpy().astype(np.int64)
    values = pc.list_flatten(histories).to_numpy(zero_copy_only=False)
    end_offsets = lengths.cumsum()
    widths = np.where(lengths > 0, 1 << np.frexp(np.maximum(lengths, 32) - 1)[1], 0)

    forecasts = np.full((len(lengths), horizon), np.nan)
    orders = np.zeros((len(lengths), 3), np.int32)
    errors = np.full(len(lengths), None)
    for width in np.unique(widths[widths > 0]):
        bucket = np.flatnonzero(widths == width)
        num_chunks = min(
            len(bucket), math.ceil(len(bucket) * int(width) / _VALUES_PER_CHUNK)
        )
        for rows in np.array_split(bucket, num_chunks):
            lags = np.arange(width, 0, -1)
            padded = values.take(end_offsets[rows, None] - lags, mode="clip")
            padded[lags > lengths[rows, None]] = 0.0
            if clean:
                with np.errstate(over="ignore"):
                    padded = replace_outliers(padded, lengths[rows])
            results = _fit_with_error_isolation(padded, lengths[rows], horizon)
            forecasts[rows], orders[rows], errors[rows] = results

    failed = pa.array(~np.isfinite(forecasts).all(axis=1))
    offsets = pa.array(np.arange(len(lengths) + 1, dtype=np.int32) * horizon)
    forecast_lists = pa.ListArray.from_arrays(
        offsets, pa.array(forecasts.ravel()), mask=failed
    )
    fields = [forecast_lists, *orders.T, pa.array(errors, pa.string())]
    return pa.StructArray.from_arrays(fields, ["forecast", "p", "d", "q", "error"])


def _fit_with_error_isolation(
    padded: np.ndarray, lengths: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return forecasts, orders and errors, bisecting on solver errors to isolate failing rows."""
    try:
        forecasts, orders = forecast_batch(padded, lengths, horizon)
    except np.linalg.LinAlgError as error:
        if len(padded) == 1:
            errors = np.array([f"the solver gave up: {error}"], object)
            return np.full((1, horizon), np.nan), np.zeros((1, 3), int), errors
        halves = zip(np.array_split(padded, 2), np.array_split(lengths, 2))
        return tuple(
            map(
                np.concatenate,
                zip(*(_fit_with_error_isolation(*half, horizon) for half in halves)),
            )
        )
    finite = np.isfinite(forecasts).all(axis=1)
    return (
        forecasts,
        orders,
        np.where(finite, None, "the fitted model's forecast is not finite"),
    )


def forecast_windows(
    bars: DataFrame, config: AnalysisConfig = AnalysisConfig()
) -> DataFrame:
    """Compute features and an ARIMA forecast for every complete window of ``bars``."""
    features = rolling_features(bars, config.lookback, config.bar_seconds)
    return forecast_features(features, config)


def forecast_features(
    features: DataFrame, config: AnalysisConfig = AnalysisConfig()
) -> DataFrame:
    """Apply ``with_arima_forecast`` to feature windows using the settings in ``config``."""
    return with_arima_forecast(features, horizon=config.horizon, clean=config.clean)


def forecast_latest_windows(
    bars: DataFrame, config: AnalysisConfig = AnalysisConfig()
) -> DataFrame:
    """Like ``forecast_windows``, but fit only the latest complete window per symbol."""
    features = rolling_features(bars, config.lookback, config.bar_seconds)
    latest = features.groupBy("symbol").agg(
        F.max_by(F.struct("*"), "event_ts").alias("window")
    )
    return forecast_features(latest.select("window.*"), config).select(*FORECAST_FIELDS)


def baseline_windows(
    ticks: DataFrame, bar_seconds: int, lookback: int = settings.LOOKBACK
) -> DataFrame:
    """Compute bars, features and the drift model's ``next_forecast`` for any series and bar size.

    ``ticks`` needs only ``symbol``, ``event_time``, ``trade_id`` and ``price``.
    """
    features = rolling_features(closing_bars(ticks, bar_seconds), lookback, bar_seconds)
    next_forecast = drift_value(F.col("past_30"), 1)
    return features.drop("last_bar_ts").withColumn("next_forecast", next_forecast)
