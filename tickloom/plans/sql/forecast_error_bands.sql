-- uses: outcomes
WITH sorted AS (
    SELECT step, count(*) AS scored, list_sort(list(abs(predicted - actual) / actual)) AS errors
    FROM outcomes
    WHERE actual > 0
    GROUP BY step
)
SELECT step, scored, errors[(50 * scored + 99) // 100] AS band_50,
       errors[(80 * scored + 99) // 100] AS band_80, errors[(95 * scored + 99) // 100] AS band_95
FROM sorted
