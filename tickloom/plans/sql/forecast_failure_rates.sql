-- uses: settled_forecasts
WITH classified AS (
    SELECT *, CASE WHEN len(forecast) = 0 THEN 'empty'
                   WHEN len([v FOR v IN forecast IF isfinite(v)]) < len(forecast) THEN 'failed'
                   WHEN len(forecast) <> 30 THEN 'wrong_size'
                   WHEN list_min(forecast) = list_max(forecast) THEN 'flat'
                   ELSE 'moving' END AS kind
    FROM settled_forecasts
)
SELECT symbol, (event_ts AT TIME ZONE 'UTC')::DATE AS forecast_date, count(*) AS forecasts,
       count(*) FILTER (kind = 'empty') AS empty_count,
       count(*) FILTER (kind = 'failed') AS failed_count,
       count(*) FILTER (kind = 'wrong_size') AS wrong_size_count,
       count(*) FILTER (kind = 'flat') AS flat_count,
       count(*) FILTER (kind = 'moving') AS moving_count,
       (empty_count + failed_count + wrong_size_count) / forecasts AS failure_rate
FROM classified
GROUP BY symbol, forecast_date
