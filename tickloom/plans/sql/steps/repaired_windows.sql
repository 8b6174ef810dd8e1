-- uses: trades
WITH bars AS (
    SELECT symbol, event_time // 1000 + 1 AS slot,
           last(price ORDER BY event_time, trade_id, price) AS close,
           last(price ORDER BY event_time, trade_id, price)
               FILTER (ingest_time IS NULL OR ingest_time - event_time <= 5000) AS old_close
    FROM trades
    GROUP BY ALL
)
SELECT symbol, to_timestamp(slot + 1) AS event_ts,
       if(count(old_close) OVER w < 30, 'insert', 'update') AS action,
       list(close) OVER w AS past_30, avg(close) OVER w AS sma_30, stddev_samp(close) OVER w AS vol_30
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY slot RANGE 29 PRECEDING)
QUALIFY count(*) OVER w = 30 AND bool_or(close IS DISTINCT FROM old_close) OVER w
