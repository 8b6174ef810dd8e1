-- uses: correlations
SELECT symbol_a, symbol_b, shared_seconds, correlation
FROM correlations
