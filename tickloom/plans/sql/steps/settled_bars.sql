-- uses: sent_bars
SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY event_ts DESC) AS recency
FROM sent_bars
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY symbol, event_ts)
