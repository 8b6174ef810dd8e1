-- uses: positive_closes
WITH trials AS (
    SELECT symbol, list(close) OVER w AS c
    FROM positive_closes
    WINDOW w AS (PARTITION BY symbol ORDER BY slot RANGE 59 PRECEDING)
    QUALIFY count(*) OVER w = 60
)
SELECT symbol, step::INT AS step, count(*) AS trials, avg(abs(c[30] - c[30 + step])) AS naive_mae,
       avg(abs(c[30] + step * (c[30] - c[1]) / 29 - c[30 + step])) AS drift_mae
FROM (SELECT *, unnest(range(1, 31)) AS step FROM trials)
GROUP BY ALL
