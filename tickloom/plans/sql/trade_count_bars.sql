-- uses: trades
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol ORDER BY event_time, trade_id, price, quantity) AS place
    FROM trades
)
SELECT symbol, (place - 1) // 100 + 1 AS bar_no, count(*)::INT AS trades,
       epoch_ms(min(event_time)) AT TIME ZONE 'UTC' AS first_ts,
       epoch_ms(max(event_time)) AT TIME ZONE 'UTC' AS last_ts,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, place) AS close, sum(quantity) AS vol
FROM numbered
GROUP BY symbol, bar_no
