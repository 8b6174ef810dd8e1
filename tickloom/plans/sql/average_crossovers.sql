-- uses: windows
WITH sides AS (
    SELECT *, close - sma_30 > 1e-9 * abs(sma_30) AS above
    FROM windows
)
SELECT bar.symbol, to_timestamp(bar.slot) AS bar_ts, if(bar.above, 'up', 'down') AS direction,
       bar.close, bar.sma_30
FROM sides bar
JOIN sides earlier ON earlier.symbol = bar.symbol AND earlier.slot = bar.slot - 1
WHERE bar.above <> earlier.above
