-- uses: log_returns
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_seconds,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM log_returns a
JOIN log_returns b ON a.slot = b.slot AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 30
