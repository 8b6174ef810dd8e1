-- uses: closes
WITH marked AS (
    SELECT symbol, slot, slot - row_number() OVER w AS run, slot - lag(slot) OVER w - 1 AS gap
    FROM closes
    WINDOW w AS (PARTITION BY symbol ORDER BY slot)
), run_totals AS (
    SELECT symbol, sum(length)::BIGINT AS bars, count(*) AS runs, max(length) AS longest_run,
           coalesce(max(gap), 0) AS longest_gap
    FROM (SELECT symbol, count(*) AS length, max(gap) AS gap FROM marked GROUP BY symbol, run)
    GROUP BY symbol
), memberships AS (
    SELECT symbol, unnest(range(slot, slot + 30)) AS window_end
    FROM closes
), window_totals AS (
    SELECT symbol, count(*) AS windows, count(*) FILTER (held = 30) AS complete_windows
    FROM (SELECT symbol, count(*) AS held FROM memberships GROUP BY symbol, window_end)
    GROUP BY symbol
)
FROM run_totals
JOIN window_totals USING (symbol)
