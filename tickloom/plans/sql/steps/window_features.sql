-- uses: windows
SELECT symbol, to_timestamp(slot + 1) AS event_ts, past_30, sma_30, vol_30
FROM windows
