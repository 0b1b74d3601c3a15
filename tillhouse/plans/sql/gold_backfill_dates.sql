WITH recomputed AS (
    SELECT * FROM region_mart WHERE event_date BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'
)
SELECT * FROM recomputed
UNION ALL
SELECT * FROM early_region_mart ANTI JOIN recomputed USING (event_date)
