-- uses: listed
WITH records AS (
    SELECT 'bars' AS topic, * FROM bar_records
    UNION ALL
    SELECT 'forecasts', * FROM forecast_records
), parsed AS (
    SELECT *, if(json_valid(decode(record_value)), decode(record_value), NULL) AS j,
           nullif(upper(j ->> 'symbol'), '') AS symbol
    FROM records
)
SELECT topic, record_offset, symbol,
       CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN symbol NOT IN (FROM listed) THEN 'unlisted'
            ELSE 'kept' END AS status
FROM parsed
