SELECT history_id, past_values, len(past_values) AS points,
       CASE WHEN past_values IS NULL THEN 'missing'
            WHEN points < 10 THEN 'short'
            WHEN len([v FOR v IN past_values IF isfinite(v)]) < points THEN 'not_finite'
            ELSE 'ok' END AS input_status
FROM price_histories
