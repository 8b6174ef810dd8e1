WITH parsed AS (
    SELECT *, if(json_valid(decode(record_value)), decode(record_value), NULL) AS j
    FROM bar_records
), fields AS (
    SELECT record_offset, broker_ts, upper(j ->> 'symbol') AS symbol,
           if(regexp_matches(j ->> 'event_ts', 'T.*(Z|[+-][0-9:]+)$'),
              try_cast(j ->> 'event_ts' AS TIMESTAMPTZ), NULL) AS event_ts,
           try_cast((j -> 'open')::VARCHAR AS DOUBLE) AS open,
           try_cast((j -> 'high')::VARCHAR AS DOUBLE) AS high,
           try_cast((j -> 'low')::VARCHAR AS DOUBLE) AS low,
           try_cast((j -> 'close')::VARCHAR AS DOUBLE) AS close,
           try_cast((j -> 'vol')::VARCHAR AS DOUBLE) AS vol
    FROM parsed
)
SELECT *
FROM fields
WHERE symbol <> '' AND event_ts IS NOT NULL
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
