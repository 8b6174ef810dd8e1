-- uses: closes
WITH RECURSIVE series AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY slot) AS place
    FROM closes
    WHERE close > 0
), walk AS (
    SELECT *, close AS anchor FROM series WHERE place = 1
    UNION ALL
    SELECT series.*, if(abs((walk.close - anchor) / anchor) > 0.001 + 1e-12, walk.close, anchor)
    FROM walk
    JOIN series ON series.symbol = walk.symbol AND series.place = walk.place + 1
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY slot) AS event_no,
       to_timestamp(slot) AS event_ts, anchor, close, (close - anchor) / anchor AS change
FROM walk
WHERE abs(change) > 0.001 + 1e-12
