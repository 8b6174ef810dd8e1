-- uses: positive_closes
WITH histories AS (
    SELECT symbol, max(slot) AS slot, arg_max(close, slot) AS last_close, count(*) AS bars
    FROM positive_closes
    GROUP BY symbol
    HAVING count(*) >= 30
)
SELECT symbol, step::INT AS step, to_timestamp(slot + step) AS t, last_close, bars
FROM (SELECT *, unnest(range(1, 31)) AS step FROM histories)
