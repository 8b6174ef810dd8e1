-- uses: sent_bars, sent_forecasts, listed
WITH chosen AS (
    SELECT request_id, requested_at, unnest(symbols) AS symbol
    FROM view_requests
    WHERE is_paused IS NOT TRUE OR cause = 'refresh'
), asked AS (
    SELECT DISTINCT request_id, requested_at, upper(symbol) AS symbol
    FROM chosen
    WHERE symbol IS NOT NULL
), bar AS (
    SELECT DISTINCT ON (request_id, symbol)
           request_id, symbol, event_ts AS bar_ts, close AS last_close
    FROM asked JOIN listed USING (symbol) JOIN sent_bars USING (symbol)
    WHERE broker_ts <= requested_at
    ORDER BY event_ts DESC, record_offset DESC
), outlook AS (
    SELECT DISTINCT ON (request_id, symbol)
           request_id, symbol, event_ts AS forecast_ts, forecast[1] AS next_forecast
    FROM asked JOIN listed USING (symbol) JOIN sent_forecasts USING (symbol)
    WHERE broker_ts <= requested_at
    ORDER BY event_ts DESC, record_offset DESC
)
SELECT request_id, symbol, bar_ts, last_close, forecast_ts, next_forecast
FROM asked
LEFT JOIN bar USING (request_id, symbol)
LEFT JOIN outlook USING (request_id, symbol)
