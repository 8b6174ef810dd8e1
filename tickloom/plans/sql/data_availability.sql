-- uses: sent_bars, sent_forecasts, listed
WITH arrivals AS (
    SELECT symbol, broker_ts, true AS is_bar FROM sent_bars
    UNION ALL
    SELECT symbol, broker_ts, false FROM sent_forecasts
)
SELECT symbol, count(*) FILTER (is_bar) AS bar_count, count(*) FILTER (NOT is_bar) AS forecast_count,
       count(is_bar) > 0 AS has_data, max(broker_ts) AS last_arrival_ts,
       bool_or(count(is_bar) > 0) OVER () AS any_data
FROM listed
LEFT JOIN arrivals USING (symbol)
GROUP BY symbol
