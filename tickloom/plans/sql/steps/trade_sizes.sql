-- uses: trades_by_period
SELECT symbol, period, list(quantity) AS sizes
FROM trades_by_period
WHERE quantity > 0
GROUP BY ALL
