WITH parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL) AS j
    FROM trade_frames
), fields AS (
    SELECT frame_id, lower(subscription) AS record_key, j ->> 's' AS symbol,
           if(regexp_full_match(j ->> 'p', '[-+.0-9eE]+'), try_cast(j ->> 'p' AS DOUBLE), NULL) AS price,
           if(regexp_full_match(j ->> 'q', '[-+.0-9eE]+'), try_cast(j ->> 'q' AS DOUBLE), NULL) AS quantity,
           if(json_type(j, 'E') LIKE '%INT', try_cast(j ->> 'E' AS BIGINT), NULL) AS event_time,
           if(json_type(j, 'T') LIKE '%INT', try_cast(j ->> 'T' AS BIGINT), NULL) AS trade_time,
           if(json_type(j, 't') LIKE '%INT', try_cast(j ->> 't' AS BIGINT), NULL) AS trade_id,
           if(json_type(j, 'm') = 'BOOLEAN', (j ->> 'm') = 'true', NULL) AS is_buyer_maker,
           epoch_us(received_at) // 1000 AS ingest_time
    FROM parsed
)
SELECT *, symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
          AND event_time IS NOT NULL AND trade_time IS NOT NULL AND trade_id IS NOT NULL
          AND is_buyer_maker IS NOT NULL AS published
FROM fields
