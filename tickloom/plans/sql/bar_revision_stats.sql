-- uses: sent_bars
WITH compared AS (
    SELECT *, row_number() OVER w AS place, lead(record_offset) OVER w IS NULL AS is_last,
           first(close) OVER w AS first_close,
           [open, high, low, close, vol]
               IS DISTINCT FROM lag([open, high, low, close, vol]) OVER w AS differs
    FROM sent_bars
    WINDOW w AS (PARTITION BY symbol, event_ts ORDER BY record_offset)
)
SELECT symbol, count(*) AS records, count(*) FILTER (place = 1) AS bars,
       count(*) FILTER (place > 1 AND differs) AS revisions,
       count(*) FILTER (place > 1 AND NOT differs) AS resends,
       count(*) FILTER (is_last AND close <> first_close) AS close_changed,
       max(epoch_us(broker_ts) // 1000 - epoch_us(event_ts) // 1000) FILTER (is_last) AS max_settle_ms
FROM compared
GROUP BY symbol
