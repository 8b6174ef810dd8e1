-- uses: streamed_trades
WITH chosen AS (
    SELECT * REPLACE (upper(symbol) AS symbol)
    FROM streamed_trades
    WHERE upper(symbol) IN (SELECT upper(symbol) FROM symbol_universe ORDER BY list_pos LIMIT 2)
), bars AS (
    SELECT symbol, event_time // 1000 + 1 AS slot,
           last(price ORDER BY event_time, trade_id, price) AS close, sum(quantity) AS vol
    FROM chosen
    GROUP BY ALL
)
SELECT symbol, to_timestamp(slot) AS event_ts, close, vol,
       row_number() OVER (PARTITION BY symbol ORDER BY slot DESC) <= 100 AS in_view,
       if(count(*) OVER w = 30 AND slot * 1000 <= (SELECT max(event_time) - 5000 FROM chosen),
          avg(close) OVER w, NULL) AS sma_30
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY slot RANGE 29 PRECEDING)
