-- uses: streamed_trades
SELECT *, slot * 1000 <= (SELECT max(event_time) - 5000 FROM streamed_trades) AS is_final
FROM (
    SELECT symbol, event_time // 1000 + 1 AS slot,
           first(price ORDER BY event_time, trade_id, price) AS open,
           max(price) AS high, min(price) AS low,
           last(price ORDER BY event_time, trade_id, price) AS close, sum(quantity) AS vol
    FROM streamed_trades
    GROUP BY ALL
)
