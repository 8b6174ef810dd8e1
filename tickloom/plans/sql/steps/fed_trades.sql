-- uses: frames
SELECT symbol, to_timestamp(slot) AS event_ts, count(*) AS fed,
       count(*) FILTER (slot * 1000 <= front - 5000) AS overdue
FROM (
    SELECT symbol, event_time // 1000 + 1 AS slot, max(event_time) OVER (
        ORDER BY frame_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM frames
    WHERE published
)
GROUP BY ALL
