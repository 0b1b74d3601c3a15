WITH reports AS (
    SELECT DISTINCT store_id, day FROM current_rows SEMI JOIN period_days USING (day)
    WHERE store_id IS NOT NULL
),
silent AS (
    SELECT store_id, day FROM (SELECT DISTINCT store_id FROM reports), period_days
    EXCEPT SELECT * FROM reports
)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY store_id ORDER BY day))::INT AS stretch
    FROM silent
)
GROUP BY store_id, stretch
