-- uses: closes
WITH RECURSIVE series AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY slot) AS place
    FROM closes
), walk AS (
    SELECT *, close AS ema_30 FROM series WHERE place = 1
    UNION ALL
    SELECT series.*, (2 * series.close + 29 * ema_30) / 31
    FROM walk
    JOIN series ON series.symbol = walk.symbol AND series.place = walk.place + 1
)
SELECT symbol, to_timestamp(slot) AS event_ts, close, ema_30
FROM walk
