-- uses: settled_forecasts, listed
SELECT symbol, event_ts AS last_actual_time, forecast AS forecast_values, 1 AS bar_duration_seconds
FROM settled_forecasts
JOIN listed USING (symbol)
WHERE recency = 1
