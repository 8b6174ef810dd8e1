-- uses: tick_messages
SELECT record_offset, decode(record_key) AS record_key, symbol_text AS symbol, price, quantity,
       payload_time, epoch_ms(payload_time) AT TIME ZONE 'UTC' AS event_ts, broker_ts
FROM tick_messages
