WITH parsed AS (
    SELECT *, if(json_valid(decode(record_value)), decode(record_value), NULL) AS j,
           coalesce(nullif(j ->> 'event_ts', ''), j ->> 'window_end_time') AS time_text
    FROM forecast_records
), fields AS (
    SELECT record_offset, broker_ts, upper(j ->> 'symbol') AS symbol,
           if(regexp_matches(time_text, 'T.*(Z|[+-][0-9:]+)$'),
              try_cast(time_text AS TIMESTAMPTZ), NULL) AS event_ts,
           try_cast(j ->> '$.forecast[*]' AS DOUBLE[]) AS forecast,
           try_cast(j ->> '$.past_30[*]' AS DOUBLE[]) AS past_30
    FROM parsed
    WHERE json_type(j, 'forecast') = 'ARRAY'
)
SELECT *
FROM fields
WHERE symbol <> '' AND event_ts IS NOT NULL
