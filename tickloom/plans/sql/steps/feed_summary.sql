-- uses: feed_closes, listed
WITH averaged AS (
    SELECT *, count(*) OVER w = 30 AS complete, avg(close) OVER w AS mean
    FROM feed_closes
    WINDOW w AS (PARTITION BY symbol ORDER BY slot RANGE 29 PRECEDING)
)
SELECT symbol, count(slot) AS bars, to_timestamp(max(slot)) AS last_bar_ts,
       arg_max(close, slot) AS last_close,
       to_timestamp(max(slot + 1) FILTER (complete)) AS forecast_ts,
       arg_max(mean, slot) FILTER (complete) AS sma_30
FROM listed
LEFT JOIN averaged USING (symbol)
GROUP BY symbol
