-- uses: trades
SELECT symbol, event_time // 1000 + 1 AS slot,
       last(price ORDER BY event_time, trade_id, price) AS close
FROM trades
GROUP BY ALL
