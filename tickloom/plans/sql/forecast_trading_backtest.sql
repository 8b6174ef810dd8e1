-- uses: outcomes
WITH positions AS (
    SELECT outcomes.symbol,
           sign(predicted - entry.close) * (actual - entry.close) / entry.close AS result
    FROM outcomes
    JOIN settled_bars entry
      ON entry.symbol = outcomes.symbol AND entry.event_ts = outcomes.event_ts - to_seconds(1)
    WHERE step = 1 AND actual > 0 AND entry.close > 0 AND predicted <> entry.close
)
SELECT symbol, count(*) AS trades, count(*) FILTER (result > 0) AS wins,
       count(*) FILTER (result < 0) AS losses, sum(greatest(result, 0)) AS gross_gain,
       sum(greatest(-result, 0)) AS gross_loss
FROM positions
GROUP BY symbol
