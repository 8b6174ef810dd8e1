-- uses: log_returns
SELECT symbol, list_reverse(list(r) OVER w) AS lags
FROM log_returns
WINDOW w AS (PARTITION BY symbol ORDER BY slot RANGE 5 PRECEDING)
QUALIFY count(*) OVER w = 6
