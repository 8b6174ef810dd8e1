-- uses: trades
WITH moves AS (
    SELECT to_timestamp((event_time // 60000 + 1) * 60) AS event_ts, symbol,
           first(price ORDER BY event_time, trade_id, price) AS open,
           last(price ORDER BY event_time, trade_id, price) AS close,
           (close - open) / open AS change
    FROM trades
    WHERE price > 0
    GROUP BY event_ts, symbol
)
SELECT event_ts,
       row_number() OVER (PARTITION BY event_ts ORDER BY abs(change) DESC, symbol)::INT AS place,
       symbol, open, close, change
FROM moves
WHERE change <> 0
QUALIFY place <= 10
