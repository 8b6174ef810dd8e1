-- uses: settled_bars, forecast_points, listed
WITH candles AS (
    SELECT symbol, 'Actual' AS series, event_ts AS t, open, high, low, close
    FROM settled_bars
    JOIN listed USING (symbol)
    WHERE recency <= 100
)
FROM candles
UNION ALL BY NAME
SELECT symbol, 'Forecast' AS series, event_ts + to_seconds(step) AS t, predicted AS forecast_value
FROM forecast_points
WHERE recency = 1 AND symbol IN (SELECT symbol FROM candles)
