-- uses: windows
SELECT this.symbol, count(*) AS windows, count(earlier.slot) AS neighbours
FROM windows this
LEFT JOIN windows earlier ON earlier.symbol = this.symbol AND earlier.slot = this.slot - 1
GROUP BY ALL
