-- uses: streamed_trades
WITH fronts AS (
    SELECT symbol, (event_time // 1000 + 1) * 1000 AS bar_end, max(event_time) OVER (
        ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM streamed_trades
), bars AS (
    SELECT symbol, allowance_seconds, count(*) AS ticks,
           count(*) FILTER (bar_end <= front - allowance_seconds * 1000) AS late
    FROM (SELECT *, unnest([0, 1, 5, 30, 120]) AS allowance_seconds FROM fronts)
    GROUP BY symbol, allowance_seconds, bar_end
)
SELECT symbol, allowance_seconds, sum(ticks)::BIGINT AS ticks, sum(late)::BIGINT AS late_ticks,
       count(*) FILTER (late > 0) AS bars_hit, count(*) FILTER (late = bars.ticks) AS bars_lost
FROM bars
GROUP BY symbol, allowance_seconds
