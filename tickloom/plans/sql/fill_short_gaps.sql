-- uses: closes
WITH gaps AS (
    SELECT *, lead(slot) OVER (PARTITION BY symbol ORDER BY slot) - slot - 1 AS silent
    FROM closes
), filled AS (
    SELECT *, unnest(range(if(silent <= 5, silent, 0) + 1)) AS age
    FROM gaps
)
SELECT symbol, to_timestamp(slot + age + 1) AS event_ts,
       (count(*) FILTER (age > 0) OVER w)::INT AS filled_bars, avg(close) OVER w AS sma_30,
       if(min(close) OVER w = max(close) OVER w, 0, stddev_samp(close) OVER w) AS vol_30
FROM filled
WINDOW w AS (PARTITION BY symbol ORDER BY slot + age RANGE 29 PRECEDING)
QUALIFY count(*) OVER w = 30
