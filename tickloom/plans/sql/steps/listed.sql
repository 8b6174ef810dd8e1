SELECT DISTINCT upper(symbol) AS symbol
FROM symbol_universe
