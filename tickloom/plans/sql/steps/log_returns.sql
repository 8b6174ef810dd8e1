-- uses: closes
SELECT bar.symbol, bar.slot, ln(bar.close / earlier.close) AS r
FROM closes bar
JOIN closes earlier ON earlier.symbol = bar.symbol AND earlier.slot = bar.slot - 1
WHERE bar.close > 0 AND earlier.close > 0
