-- uses: trades
SELECT bar_seconds, symbol,
       to_timestamp((event_time // 1000 // bar_seconds + 1) * bar_seconds) AS event_ts,
       first(price ORDER BY event_time, trade_id, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, trade_id, price) AS close,
       sum(quantity) AS vol, count(DISTINCT event_time // 1000) AS active_seconds
FROM (SELECT *, unnest([60, 300, 3600, 86400]) AS bar_seconds FROM trades)
GROUP BY ALL
