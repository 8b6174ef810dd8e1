-- uses: window_features
SELECT symbol, event_ts, log10(1 + 10000 * vol_30 / sma_30) AS spread,
       if(vol_30 = 0, 0, abs(past_30[30] - past_30[1])
           / list_sum([abs(past_30[i + 1] - past_30[i]) FOR i IN range(1, 30)])) AS trend
FROM window_features
WHERE list_min(past_30) > 0
