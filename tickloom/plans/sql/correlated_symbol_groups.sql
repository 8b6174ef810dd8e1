-- uses: correlations
WITH RECURSIVE edges AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
    FROM correlations
    WHERE correlation >= 0.6
), reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM log_returns
    UNION
    SELECT reach.symbol, partner FROM reach JOIN edges ON edges.symbol = member
)
SELECT symbol, (SELECT count(*) FROM edges WHERE edges.symbol = reach.symbol) AS links,
       min(member) AS group_symbol, count(*) AS group_size
FROM reach
GROUP BY symbol
