-- uses: headlines
SELECT symbol, bars_kept, forecasts_kept, last_close, next_forecast, headline
FROM headlines
