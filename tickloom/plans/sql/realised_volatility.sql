-- uses: log_returns
SELECT symbol, epoch_ms((slot - 1) * 1000)::DATE AS trade_date, count(*) AS return_count,
       sqrt(sum(r * r)) AS realised_vol, sqrt(avg(r * r)) AS vol_per_second,
       max(abs(r)) AS largest_move
FROM log_returns
GROUP BY ALL
