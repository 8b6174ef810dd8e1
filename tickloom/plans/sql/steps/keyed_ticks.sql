SELECT lower(symbol) AS record_key, *
FROM ticks
