-- uses: trades
SELECT *, row_number() OVER (
    PARTITION BY symbol
    ORDER BY event_time, trade_id, price, quantity, trade_time, is_buyer_maker, ingest_time NULLS LAST
)::INT AS trade_no
FROM trades
QUALIFY trade_no <= 50
