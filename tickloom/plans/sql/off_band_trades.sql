-- uses: windows
SELECT trades.symbol, trade_id, event_time, price, sma_30, vol_30,
       (price - sma_30) / vol_30 AS z_score
FROM trades
JOIN windows ON windows.symbol = trades.symbol AND slot = event_time // 1000
WHERE vol_30 > 0 AND abs(z_score) > 4.000001
