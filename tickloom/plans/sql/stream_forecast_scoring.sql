-- uses: sent_forecasts, sent_bars
SELECT sent_forecasts.record_offset AS forecast_offset, sent_bars.record_offset AS bar_offset,
       symbol, event_ts, forecast[1] AS predicted, close AS actual,
       abs(forecast[1] - close) AS abs_error
FROM sent_forecasts
JOIN sent_bars USING (symbol, event_ts)
WHERE isfinite(forecast[1])
