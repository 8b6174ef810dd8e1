-- uses: tick_messages
SELECT *
FROM tick_messages
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND event_time IS NOT NULL
  AND trade_time IS NOT NULL AND trade_id IS NOT NULL AND is_buyer_maker IS NOT NULL
