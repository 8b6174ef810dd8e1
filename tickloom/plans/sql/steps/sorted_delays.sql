SELECT symbol, list_sort(list(ingest_time - event_time)) AS delays
FROM ticks
WHERE symbol IS NOT NULL AND ingest_time IS NOT NULL AND event_time IS NOT NULL
GROUP BY symbol
