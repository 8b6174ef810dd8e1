-- uses: forecast_points, settled_bars
SELECT point.*, bar.close AS actual
FROM forecast_points point
JOIN settled_bars bar
  ON bar.symbol = point.symbol AND bar.event_ts = point.event_ts + to_seconds(step - 1)
WHERE isfinite(predicted)
