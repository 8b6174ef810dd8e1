-- uses: forecast_points
SELECT symbol, event_ts AS forecast_ts, step, event_ts + to_seconds(step) AS t,
       predicted AS forecast_value
FROM forecast_points
