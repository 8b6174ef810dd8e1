-- uses: frames
SELECT *
FROM frames
