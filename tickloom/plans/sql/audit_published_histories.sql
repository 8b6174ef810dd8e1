-- uses: settled_forecasts, settled_bars
WITH compared AS (
    SELECT claim.symbol, claim.event_ts AS forecast_ts, past_30,
           coalesce(list(close ORDER BY bar.event_ts) FILTER (close IS NOT NULL), []) AS expected
    FROM settled_forecasts claim
    LEFT JOIN settled_bars bar
      ON bar.symbol = claim.symbol
     AND bar.event_ts BETWEEN claim.event_ts - to_seconds(30) AND claim.event_ts - to_seconds(1)
    GROUP BY ALL
)
SELECT symbol, forecast_ts, len(past_30)::INT AS history_size, len(expected)::INT AS bars_found,
       CASE WHEN history_size <> 30 THEN 'wrong_size'
            WHEN bars_found <> 30 THEN 'bars_missing'
            WHEN past_30 = expected THEN 'ok'
            WHEN list_sort(past_30) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS status
FROM compared
