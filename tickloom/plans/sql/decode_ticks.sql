-- uses: tick_messages
SELECT record_offset, symbol, price, quantity, trade_time, trade_id, is_buyer_maker,
       epoch_ms(event_time) AT TIME ZONE 'UTC' AS event_ts,
       epoch_ms(ingest_time) AT TIME ZONE 'UTC' AS ingest_ts
FROM tick_messages
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND trade_time IS NOT NULL AND trade_id IS NOT NULL AND is_buyer_maker IS NOT NULL
