-- uses: punctual_trades
WITH changes AS (
    SELECT symbol, slot, delivery AS changed_in, count(*) AS new_trades,
           row_number() OVER w AS revision, lead(delivery) OVER w IS NULL AS is_last
    FROM punctual_trades
    GROUP BY symbol, slot, delivery
    WINDOW w AS (PARTITION BY symbol, slot ORDER BY delivery)
)
SELECT symbol, to_timestamp(slot) AS event_ts,
       first(price ORDER BY event_time, trade_id, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, trade_id, price) AS close,
       sum(quantity) AS vol, count(*) AS trades, revision::INT AS revision, new_trades, is_last
FROM changes
JOIN punctual_trades USING (symbol, slot)
WHERE delivery <= changed_in
GROUP BY ALL
