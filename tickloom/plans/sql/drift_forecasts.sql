SELECT history_id, symbol, event_ts,
       CASE WHEN past_values IS NULL THEN []::DOUBLE[]
            WHEN len(past_values) < 10
              OR len([v FOR v IN past_values IF isfinite(v)]) < len(past_values)
            THEN ['NaN'::DOUBLE FOR step IN range(30)]
            ELSE [past_values[-1] + step * (past_values[-1] - past_values[1]) / (len(past_values) - 1)
                  FOR step IN range(1, 31)]
       END AS forecast
FROM price_histories
