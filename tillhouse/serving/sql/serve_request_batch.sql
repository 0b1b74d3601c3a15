WITH mart_rows AS (
    SELECT '/sales/by-region' AS endpoint, event_date, total_revenue FROM region_mart
    UNION ALL SELECT '/sales/by-category', event_date, total_revenue FROM category_mart
    UNION ALL SELECT '/sales/margin', event_date, total_revenue FROM margin_mart
),
asked AS (
    SELECT request_id, endpoint, make_timestamp(epoch_us(requested_at))::DATE AS today,
        CASE WHEN start_date IS NULL THEN today - 30
            WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND start_date >= '0001'
            THEN try_cast(start_date AS DATE) END AS first_day,
        CASE WHEN end_date IS NULL THEN today
            WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') AND end_date >= '0001'
            THEN try_cast(end_date AS DATE) END AS last_day,
        CASE WHEN endpoint NOT IN ('/sales/by-region', '/sales/by-category', '/sales/margin')
            THEN 404
            WHEN first_day IS NULL OR last_day IS NULL THEN 422 ELSE 200 END AS status
    FROM report_requests
)
SELECT request_id, status,
    CASE WHEN status = 200 THEN count(m.event_date) END AS row_count,
    CASE WHEN status = 200 THEN coalesce(sum(m.total_revenue), 0) END AS revenue
FROM asked a
LEFT JOIN mart_rows m ON a.endpoint = m.endpoint AND m.event_date BETWEEN first_day AND last_day
GROUP BY request_id, status
