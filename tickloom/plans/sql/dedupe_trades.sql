-- uses: trades
SELECT *, count(*) OVER trade AS copies,
       count(DISTINCT (event_time, price, quantity, trade_time, is_buyer_maker)) OVER trade > 1
           AS conflicting
FROM trades
WINDOW trade AS (PARTITION BY symbol, trade_id)
QUALIFY row_number() OVER (
    trade ORDER BY ingest_time NULLS LAST, event_time, price, quantity, trade_time, is_buyer_maker) = 1
