-- uses: closes
SELECT *, to_timestamp(slot) AS event_ts
FROM closes
WHERE close > 0
