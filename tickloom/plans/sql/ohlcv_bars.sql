-- uses: trades
SELECT symbol, to_timestamp(event_time // 1000 + 1) AS event_ts,
       first(price ORDER BY event_time, trade_id, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, trade_id, price) AS close,
       sum(quantity) AS vol, count(*) AS trades
FROM trades
GROUP BY ALL
