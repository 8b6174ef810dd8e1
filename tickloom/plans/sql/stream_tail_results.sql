-- uses: sent_bars, listed
WITH later AS (
    SELECT record_offset
    FROM bar_records
    QUALIFY row_number() OVER (ORDER BY record_offset) > count(*) OVER () // 2
)
SELECT record_offset, symbol, event_ts AS t, open, high, low, close
FROM sent_bars
JOIN later USING (record_offset)
JOIN listed USING (symbol)
