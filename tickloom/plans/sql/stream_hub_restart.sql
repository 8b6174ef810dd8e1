-- uses: streamed_bars
WITH marked AS (
    SELECT *, is_final AND count(*) OVER (
        PARTITION BY symbol ORDER BY slot RANGE 29 PRECEDING) = 30 AS ends_window
    FROM streamed_bars
)
SELECT symbol, count(*) AS bars, count(*) FILTER (ends_window) AS forecasts, sum(vol) AS vol,
       to_timestamp(max(slot)) AS last_bar_ts,
       to_timestamp(max(slot + 1) FILTER (ends_window)) AS last_forecast_ts,
       arg_max(close, slot) AS last_close
FROM marked
GROUP BY symbol
