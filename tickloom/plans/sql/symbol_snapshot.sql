-- uses: settled_bars, settled_forecasts, listed
WITH candles AS (
    SELECT symbol, list(event_ts ORDER BY event_ts) AS bar_times,
           list(open ORDER BY event_ts) AS opens, list(high ORDER BY event_ts) AS highs,
           list(low ORDER BY event_ts) AS lows, list(close ORDER BY event_ts) AS closes
    FROM settled_bars
    WHERE recency <= 100
    GROUP BY symbol
)
SELECT symbol, coalesce(bar_times, []) AS bar_times, coalesce(opens, []) AS opens,
       coalesce(highs, []) AS highs, coalesce(lows, []) AS lows, coalesce(closes, []) AS closes,
       event_ts AS forecast_ts, forecast AS forecast_values
FROM listed
LEFT JOIN candles USING (symbol)
LEFT JOIN (FROM settled_forecasts WHERE recency = 1) USING (symbol)
