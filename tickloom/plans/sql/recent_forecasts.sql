-- uses: settled_forecasts, listed
SELECT symbol, event_ts AS window_end_time, recency::INT AS recency, forecast
FROM settled_forecasts
JOIN listed USING (symbol)
WHERE recency <= 60
