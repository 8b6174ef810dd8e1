WITH parsed AS (
    SELECT *, if(json_valid(decode(record_value)), decode(record_value), NULL) AS j
    FROM tick_records
)
SELECT * EXCLUDE (j), coalesce(json_type(j) = 'OBJECT', false) AS readable,
       if(json_type(j, 'symbol') = 'VARCHAR', j ->> 'symbol', NULL) AS symbol,
       j ->> 'symbol' AS symbol_text,
       try_cast((j -> 'price')::VARCHAR AS DOUBLE) AS price,
       try_cast((j -> 'quantity')::VARCHAR AS DOUBLE) AS quantity,
       if(json_type(j, 'event_time') LIKE '%INT', try_cast(j ->> 'event_time' AS BIGINT), NULL) AS event_time,
       if(json_type(j, 'trade_time') LIKE '%INT', try_cast(j ->> 'trade_time' AS BIGINT), NULL) AS trade_time,
       if(json_type(j, 'trade_id') LIKE '%INT', try_cast(j ->> 'trade_id' AS BIGINT), NULL) AS trade_id,
       if(json_type(j, 'is_buyer_maker') = 'BOOLEAN', (j ->> 'is_buyer_maker') = 'true', NULL) AS is_buyer_maker,
       if(json_type(j, 'ingest_time') LIKE '%INT', try_cast(j ->> 'ingest_time' AS BIGINT), NULL) AS ingest_time,
       if(json_type(j, 'timestamp') LIKE '%INT', try_cast(j ->> 'timestamp' AS BIGINT), NULL) AS payload_time
FROM parsed
