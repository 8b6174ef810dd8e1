-- uses: trades
SELECT symbol, to_timestamp((event_time // 60000 + 1) * 60) AS event_ts, count(*) AS trades,
       sum(price * quantity) AS turnover, turnover / sum(quantity) AS vwap,
       sum(if(is_buyer_maker, 0, quantity)) AS buy_vol,
       sum(if(is_buyer_maker, quantity, 0)) AS sell_vol,
       buy_vol / (buy_vol + sell_vol) AS buy_share
FROM trades
WHERE price > 0 AND quantity > 0
GROUP BY symbol, event_ts
