-- uses: trades
SELECT symbol, to_timestamp(event_time // 1000 + 1) AS event_ts,
       first(price ORDER BY event_time, trade_id, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, trade_id, price) AS close, sum(quantity) AS vol,
       count(*) FILTER (late) AS late_ticks, if(bool_and(late), 'insert', 'update') AS action,
       last(price ORDER BY event_time, trade_id, price) FILTER (NOT late) AS old_close
FROM (SELECT *, coalesce(ingest_time - event_time > 5000, false) AS late FROM trades)
GROUP BY symbol, event_ts
HAVING bool_or(late)
