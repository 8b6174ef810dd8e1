-- uses: headlines
SELECT symbol, last_close, next_forecast, headline
FROM headlines
