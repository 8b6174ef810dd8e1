-- uses: closes
SELECT symbol, slot, close, list(close) OVER w AS past_30, avg(close) OVER w AS sma_30,
       if(min(close) OVER w = max(close) OVER w, 0, stddev_samp(close) OVER w) AS vol_30
FROM closes
WINDOW w AS (PARTITION BY symbol ORDER BY slot RANGE 29 PRECEDING)
QUALIFY count(*) OVER w = 30
