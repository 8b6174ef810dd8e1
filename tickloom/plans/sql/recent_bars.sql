-- uses: settled_bars, listed
SELECT symbol, event_ts AS t,
       row_number() OVER (PARTITION BY symbol ORDER BY event_ts)::INT AS bar_no,
       open, high, low, close
FROM settled_bars
JOIN listed USING (symbol)
WHERE recency <= 100
