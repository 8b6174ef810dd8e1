-- uses: trades, listed
WITH traded AS (
    SELECT upper(symbol) AS symbol, to_timestamp((event_time // 60000 + 1) * 60) AS event_ts,
           count(*) AS ticks, sum(quantity) AS vol,
           last(price ORDER BY event_time, trade_id, price) AS close
    FROM trades
    WHERE upper(symbol) IN (FROM listed)
    GROUP BY ALL
), cells AS (
    SELECT symbol, unnest((SELECT list(DISTINCT event_ts) FROM traded)) AS event_ts
    FROM listed
)
SELECT symbol, event_ts, coalesce(ticks, 0) AS trades, coalesce(vol, 0) AS vol,
       last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY event_ts) AS last_price
FROM cells
LEFT JOIN traded USING (symbol, event_ts)
