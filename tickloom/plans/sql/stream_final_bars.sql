-- uses: streamed_bars
SELECT symbol, to_timestamp(slot) AS event_ts, open, high, low, close, vol
FROM streamed_bars
WHERE is_final
