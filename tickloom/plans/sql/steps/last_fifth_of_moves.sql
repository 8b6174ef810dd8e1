-- uses: positive_closes
SELECT bar.symbol, bar.event_ts AS bar_ts, later.close > bar.close AS went_up
FROM positive_closes bar
JOIN positive_closes earlier ON earlier.symbol = bar.symbol AND earlier.slot = bar.slot - 1
JOIN positive_closes later ON later.symbol = bar.symbol AND later.slot = bar.slot + 1
WHERE later.close <> bar.close
QUALIFY 5 * (rank() OVER (ORDER BY bar.slot) - 1) >= 4 * count(*) OVER ()
