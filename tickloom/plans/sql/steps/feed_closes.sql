-- uses: frames
SELECT upper(symbol) AS symbol, event_time // 1000 + 1 AS slot, to_timestamp(slot) AS event_ts,
       last(price ORDER BY event_time, trade_id, price) AS close
FROM frames
WHERE published
GROUP BY upper(symbol), slot
