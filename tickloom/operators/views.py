"""Dashboard views built from valid bar and forecast records (see ``results``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.numbers import format_price
from tickloom.functions.times import add_seconds
from tickloom.operators.ranking import prefilter_top_rows
from tickloom.operators.results import union_result_topics, last_revisions
from tickloom.operators.scans import MICROSECOND_BLOCKS, running_max
from tickloom.operators.symbols import Universe
from tickloom.schemas import PRICE_FIELDS


def get_latest_results(results: DataFrame, limit: int) -> DataFrame:
    """Return the last revision of each symbol's latest ``limit`` event times.

    ``recency`` 1 is the newest. Older event times are filtered out map-side, before deduplicating
    revisions, so that only a small fraction of a large topic is shuffled.
    """
    order = [F.desc("event_ts")]
    candidates = last_revisions(
        prefilter_top_rows(results, ["symbol"], order, limit, F.dense_rank)
    )
    recency = F.row_number().over(Window.partitionBy("symbol").orderBy(*order))
    return candidates.withColumn("recency", recency).filter(F.col("recency") <= limit)


def latest(results: DataFrame) -> DataFrame:
    """Return the last revision of each symbol's latest event time, even with out-of-order data."""
    order = ["event_ts", "record_offset"]
    payload = [column for column in results.columns if column not in ("symbol", *order)]
    latest_rows = results.groupBy("symbol").agg(
        F.max(F.struct(*order, *payload)).alias("winner")
    )
    return latest_rows.select("symbol", "winner.*")


def bar_view(bars: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project bars for charting: the timestamp as ``t`` and the OHLC prices, without volume."""
    return bars.select(
        "symbol", F.col("event_ts").alias("t"), *extra_columns, *PRICE_FIELDS
    )


def recent_bars(bars: DataFrame, limit: int = settings.MAX_RECENT_BARS) -> DataFrame:
    """Return each symbol's latest ``limit`` bars, numbered oldest first by ``bar_no``."""
    bar_no = F.row_number().over(Window.partitionBy("symbol").orderBy("event_ts"))
    return bar_view(get_latest_results(bars, limit), bar_no.alias("bar_no"))


def recent_forecasts(
    forecasts: DataFrame, limit: int = settings.MAX_RECENT_FORECASTS
) -> DataFrame:
    """Return each symbol's latest ``limit`` forecasts, numbered newest first by ``recency``."""
    return get_latest_results(forecasts, limit).select(
        "symbol", F.col("event_ts").alias("window_end_time"), "recency", "forecast"
    )


def forecast_view(
    forecasts: DataFrame, bar_seconds: int = settings.BAR_SECONDS
) -> DataFrame:
    """Project forecasts for charting: the forecast origin, the values and the bar duration."""
    return forecasts.select(
        "symbol",
        F.col("event_ts").alias("last_actual_time"),
        F.col("forecast").alias("forecast_values"),
        F.lit(bar_seconds).alias("bar_duration_seconds"),
    )


def forecast_timeline(
    forecasts: DataFrame,
    bar_seconds: int = settings.BAR_SECONDS,
    anchor: str = "event_ts",
) -> DataFrame:
    """Explode forecasts to one row per value, timestamped ``step`` bars after column ``anchor``.

    Charts anchor on the forecast's own timestamp, leaving a one-bar gap after the last candle.
    Anchoring on ``last_bar_ts`` aligns each value with the bar it predicts.
    """
    points = forecasts.select("*", F.posexplode("forecast").alias("at", "value"))
    step = F.col("at") + 1
    return points.select(
        "symbol",
        F.col("event_ts").alias("forecast_ts"),
        step.alias("step"),
        add_seconds(anchor, step * bar_seconds).alias("t"),
        F.col("value").alias("forecast_value"),
    )


def data_availability(
    universe: Universe, bars: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Count the records received per listed symbol, and flag whether any symbol has data."""
    listed_records = universe.keep_listed(union_result_topics(bars, forecasts))
    counts = listed_records.groupBy("symbol").agg(
        F.count_if(F.col("topic") == "bars").alias("bar_count"),
        F.count_if(F.col("topic") == "forecasts").alias("forecast_count"),
        F.max("broker_ts").alias("last_arrival_ts"),
    )
    return universe.symbols.join(counts, "symbol", "left").select(
        "symbol",
        F.zeroifnull("bar_count").alias("bar_count"),
        F.zeroifnull("forecast_count").alias("forecast_count"),
        F.col("bar_count").isNotNull().alias("has_data"),
        "last_arrival_ts",
        (F.count("bar_count").over(Window.partitionBy()) > 0).alias("any_data"),
    )


def symbol_snapshot(
    universe: Universe,
    bars: DataFrame,
    forecasts: DataFrame,
    limit: int = settings.MAX_RECENT_BARS,
) -> DataFrame:
    """Return one row per listed symbol: recent bars as parallel arrays and the latest forecast."""
    candles = (
        get_latest_results(universe.keep_listed(bars), limit)
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("event_ts", *PRICE_FIELDS))).alias(
                "candles"
            )
        )
    )
    latest_forecasts = latest(
        universe.keep_listed(forecasts).select(
            "symbol", "event_ts", "record_offset", "forecast"
        )
    )

    def get_field_array(field: str) -> Column:
        return F.coalesce(F.col("candles")[field], F.array())

    return (
        universe.symbols.join(candles, "symbol", "left")
        .join(latest_forecasts, "symbol", "left")
        .select(
            "symbol",
            get_field_array("event_ts").alias("bar_times"),
            *[get_field_array(price).alias(f"{price}s") for price in PRICE_FIELDS],
            F.col("event_ts").alias("forecast_ts"),
            F.col("forecast").alias("forecast_values"),
        )
    )


def chart_series(
    snapshot: DataFrame, bar_seconds: int = settings.BAR_SECONDS
) -> DataFrame:
    """Explode a snapshot into candles and forecast points on a shared time axis.

    Symbols without bars are omitted.
    """
    null_price = F.lit(None).cast("double")

    def build_candle(ts: Column, index: Column) -> Column:
        prices = [F.get(f"{price}s", index).alias(price) for price in PRICE_FIELDS]
        return _chart_point_struct("Actual", ts, prices, null_price)

    def build_forecast_point(value: Column, index: Column) -> Column:
        ts = add_seconds("forecast_ts", (index + 1) * bar_seconds)
        return _chart_point_struct(
            "Forecast", ts, [null_price.alias(p) for p in PRICE_FIELDS], value
        )

    points = F.concat(
        F.transform("bar_times", build_candle),
        F.transform(F.coalesce("forecast_values", F.array()), build_forecast_point),
    )
    return snapshot.filter(F.size("bar_times") > 0).select("symbol", F.inline(points))


def _chart_point_struct(
    series_name: str, ts: Column, prices: list[Column], value: Column
) -> Column:
    return F.struct(
        F.lit(series_name).alias("series"),
        ts.alias("t"),
        *prices,
        value.alias("forecast_value"),
    )


def headline(symbol: Column, close: Column, next_forecast: Column) -> Column:
    """Format the caption displayed under a symbol's chart."""
    forecast_suffix = F.concat(F.lit(" | Next Forecast: "), format_price(next_forecast))
    quote = F.concat_ws(
        "", symbol, F.lit(" - Close: "), format_price(close), forecast_suffix
    )
    return F.when(
        close.isNull(), F.concat(symbol, F.lit(": Waiting for data..."))
    ).otherwise(quote)


def snapshot_headlines(snapshot: DataFrame) -> DataFrame:
    """Return ``last_close``, ``next_forecast`` and ``headline`` for each snapshot row."""
    last_close = F.try_element_at("closes", F.lit(-1))
    next_forecast = F.get("forecast_values", 0)
    return snapshot.select(
        "symbol",
        last_close.alias("last_close"),
        next_forecast.alias("next_forecast"),
        headline(F.col("symbol"), last_close, next_forecast).alias("headline"),
    )


def headlines(universe: Universe, bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Aggregate deduplicated results to counts, latest values and a headline per listed symbol."""
    bar_summary = bars.groupBy("symbol").agg(
        F.count("*").alias("bars_kept"),
        F.max_by("close", "event_ts").alias("last_close"),
    )
    forecast_summary = forecasts.groupBy("symbol").agg(
        F.count("*").alias("forecasts_kept"),
        F.max_by(F.get("forecast", 0), "event_ts").alias("next_forecast"),
    )
    headline_text = headline(
        F.col("symbol"), F.col("last_close"), F.col("next_forecast")
    )
    return (
        universe.symbols.join(bar_summary, "symbol", "left")
        .join(forecast_summary, "symbol", "left")
        .select(
            "symbol",
            F.zeroifnull("bars_kept").alias("bars_kept"),
            F.zeroifnull("forecasts_kept").alias("forecasts_kept"),
            "last_close",
            "next_forecast",
            headline_text.alias("headline"),
        )
    )


def served_requests(requests: DataFrame) -> DataFrame:
    """Return one row per served request and symbol. Paused views serve only manual refreshes."""
    is_skipped = F.col("is_paused").eqNullSafe(True) & ~F.col("cause").eqNullSafe(
        "refresh"
    )
    return (
        requests.filter(~is_skipped)
        .select("request_id", "requested_at", F.explode("symbols").alias("symbol"))
        .filter(F.col("symbol").isNotNull())
        .withColumn("symbol", F.upper("symbol"))
        .distinct()
    )


def request_snapshots(
    requests: DataFrame, universe: Universe, bars: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the latest bar and forecast published as of each request.

    This as-of join avoids a range join between requests and records. Both are aggregated to one
    row per symbol and timestamp, and the latest record is forward-filled along that timeline.
    """
    served = served_requests(requests).withColumnRenamed("requested_at", "at")

    def select_published(results: DataFrame, name: str, value: Column) -> DataFrame:
        record = F.struct("event_ts", "record_offset", value.alias("value")).alias(name)
        return results.select("symbol", F.col("broker_ts").alias("at"), record)

    published = select_published(bars, "bar", F.col("close")).unionByName(
        select_published(forecasts, "outlook", F.get("forecast", 0)),
        allowMissingColumns=True,
    )
    events = (
        universe.keep_listed(published)
        .unionByName(served.select("symbol", "at"), allowMissingColumns=True)
        .groupBy("at", "symbol")
        .agg(F.max("bar").alias("bar"), F.max("outlook").alias("outlook"))
    )
    fill_values = {"earlier_bar": F.col("bar"), "earlier_outlook": F.col("outlook")}
    timeline = running_max(
        events, ["symbol"], F.unix_micros("at"), fill_values, MICROSECOND_BLOCKS
    )
    bar = F.greatest("bar", "earlier_bar")
    forecast = F.greatest("outlook", "earlier_outlook")
    as_of_values = timeline.select(
        "symbol",
        "at",
        bar["event_ts"].alias("bar_ts"),
        bar["value"].alias("last_close"),
        forecast["event_ts"].alias("forecast_ts"),
        forecast["value"].alias("next_forecast"),
    )
    return served.join(as_of_values, ["symbol", "at"]).select(
        "request_id", "symbol", "bar_ts", "last_close", "forecast_ts", "next_forecast"
    )
