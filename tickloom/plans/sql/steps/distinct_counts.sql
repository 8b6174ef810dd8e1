-- uses: trades_by_period
SELECT period, count(*) AS ticks, count(DISTINCT (symbol, trade_id)) AS distinct_trades,
       count(DISTINCT (symbol, event_time // 1000)) AS distinct_bars,
       count(DISTINCT symbol) AS distinct_symbols
FROM trades_by_period
GROUP BY period
