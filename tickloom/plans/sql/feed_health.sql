-- uses: frames
WITH timed AS (
    SELECT record_key AS subscription, epoch_ms(ingest_time)::DATE AS feed_date, published,
           if(published, ingest_time - event_time, NULL) AS delay,
           ingest_time - lag(ingest_time) OVER (
               PARTITION BY record_key, ingest_time // 86400000 ORDER BY ingest_time) AS stall
    FROM frames
)
SELECT subscription, feed_date, count(*) AS frames, count(*) FILTER (NOT published) AS bad_frames,
       count(*) FILTER (delay > 5000) AS slow_frames, count(*) FILTER (delay < 0) AS early_frames,
       coalesce(max(stall), 0) AS longest_stall_ms
FROM timed
GROUP BY subscription, feed_date
