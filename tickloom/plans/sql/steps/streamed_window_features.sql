-- uses: streamed_bars
SELECT symbol, to_timestamp(slot + 1) AS event_ts, list(close) OVER w AS past_30,
       avg(close) OVER w AS sma_30, stddev_samp(close) OVER w AS vol_30
FROM streamed_bars
WHERE is_final
WINDOW w AS (PARTITION BY symbol ORDER BY slot RANGE 29 PRECEDING)
QUALIFY count(*) OVER w = 30
