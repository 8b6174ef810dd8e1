-- uses: streamed_trades
WITH deliveries AS (
    SELECT record_offset,
           ceil(4 * row_number() OVER (ORDER BY record_offset) / count(*) OVER ()) AS delivery
    FROM tick_records
), delivered AS (
    SELECT *, event_time // 1000 + 1 AS slot
    FROM streamed_trades
    JOIN deliveries USING (record_offset)
), newest AS (
    SELECT delivery, max(event_time) AS event_time
    FROM delivered
    GROUP BY delivery
), cutoffs AS (
    SELECT later.delivery, max(earlier.event_time) - 5000 AS cutoff
    FROM newest AS later
    JOIN newest AS earlier ON earlier.delivery < later.delivery
    GROUP BY later.delivery
)
SELECT *
FROM delivered
LEFT JOIN cutoffs USING (delivery)
WHERE cutoff IS NULL OR slot * 1000 > cutoff
