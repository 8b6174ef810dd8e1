WITH seen AS (
    SELECT upper(symbol) AS symbol, trade_id, min(event_time) AS first_ms, max(event_time) AS last_ms
    FROM ticks
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    GROUP BY ALL
)
SELECT symbol, lag(trade_id) OVER w + 1 AS first_missing, trade_id - 1 AS last_missing,
       trade_id - lag(trade_id) OVER w - 1 AS missing,
       epoch_ms(lag(last_ms) OVER w) AT TIME ZONE 'UTC' AS before_ts,
       epoch_ms(first_ms) AT TIME ZONE 'UTC' AS after_ts
FROM seen
WINDOW w AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing > 0
