-- uses: trades
SELECT symbol, epoch_ms(event_time)::DATE AS trade_date, price, count(*) AS level_ticks,
       (sum(count(*)) OVER (PARTITION BY symbol, trade_date))::BIGINT AS day_ticks
FROM trades
WHERE price > 0
GROUP BY symbol, trade_date, price
QUALIFY day_ticks >= 100
