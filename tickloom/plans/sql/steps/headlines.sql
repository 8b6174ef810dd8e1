-- uses: settled_bars, settled_forecasts, listed
WITH bar AS (
    SELECT symbol, count(*) AS bars_kept, max(close) FILTER (recency = 1) AS last_close
    FROM settled_bars
    WHERE recency <= 100
    GROUP BY symbol
), outlook AS (
    SELECT symbol, count(*) AS forecasts_kept, max(forecast[1]) FILTER (recency = 1) AS next_forecast
    FROM settled_forecasts
    WHERE recency <= 60
    GROUP BY symbol
)
SELECT symbol, coalesce(bars_kept, 0) AS bars_kept, coalesce(forecasts_kept, 0) AS forecasts_kept,
       last_close, next_forecast,
       if(last_close IS NULL, symbol || ': Waiting for data...', concat(
           symbol, ' - Close: ', if(last_close < 0, '-', ''), abs(last_close)::VARCHAR::DECIMAL(38, 2),
           ' | Next Forecast: ' || if(isnan(next_forecast), 'nan',
               if(next_forecast < 0, '-', '') || abs(next_forecast)::VARCHAR::DECIMAL(38, 2))
       )) AS headline
FROM listed
LEFT JOIN bar USING (symbol)
LEFT JOIN outlook USING (symbol)
