-- uses: settled_bars
SELECT symbol, event_ts, open, high, low, close, vol, record_offset,
       (event_ts AT TIME ZONE 'UTC')::DATE AS bar_date
FROM settled_bars
