-- uses: frames
SELECT * EXCLUDE (published)
FROM frames
WHERE record_key IN (SELECT lower(symbol) FROM symbol_universe ORDER BY list_pos LIMIT 2)
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY frame_id) <= 1500 AND published
