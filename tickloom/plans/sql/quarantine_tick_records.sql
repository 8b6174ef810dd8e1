-- uses: tick_messages
WITH judged AS (
    SELECT *, concat_ws(',',
        if(symbol IS NULL, 'symbol', NULL), if(price IS NULL, 'price', NULL),
        if(quantity IS NULL, 'quantity', NULL), if(event_time IS NULL, 'event_time', NULL),
        if(trade_time IS NULL, 'trade_time', NULL), if(trade_id IS NULL, 'trade_id', NULL),
        if(is_buyer_maker IS NULL, 'is_buyer_maker', NULL)) AS bad_fields
    FROM tick_messages
)
SELECT record_offset,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN bad_fields = 'event_time' THEN 'no_event_time'
            ELSE 'invalid' END AS reason,
       bad_fields, decode(record_value) AS raw_value
FROM judged
WHERE bad_fields <> ''
