-- uses: settled_forecasts
SELECT symbol, event_ts, recency, generate_subscripts(forecast, 1)::INT AS step,
       unnest(forecast) AS predicted
FROM settled_forecasts
