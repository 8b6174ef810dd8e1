-- uses: closes
WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY slot) AS peak
    FROM closes
    WHERE close > 0
), deepest AS (
    SELECT DISTINCT ON (symbol) *, (peak - close) / peak AS drawdown
    FROM falls
    ORDER BY drawdown DESC, slot
), first_reached AS (
    SELECT symbol, close AS peak, min(slot) AS peak_slot
    FROM closes
    GROUP BY ALL
)
SELECT symbol, drawdown, to_timestamp(peak_slot) AS peak_ts, peak AS peak_close,
       to_timestamp(slot) AS trough_ts, close AS trough_close
FROM deepest
JOIN first_reached USING (symbol, peak)
