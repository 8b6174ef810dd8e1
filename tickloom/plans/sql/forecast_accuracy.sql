-- uses: outcomes
SELECT outcomes.symbol, step, count(*) AS scored, avg(abs(predicted - actual)) AS mae,
       sqrt(avg((predicted - actual) ** 2)) AS rmse, avg(abs(baseline.close - actual)) AS naive_mae
FROM outcomes
JOIN settled_bars baseline
  ON baseline.symbol = outcomes.symbol AND baseline.event_ts = outcomes.event_ts - to_seconds(1)
GROUP BY ALL
