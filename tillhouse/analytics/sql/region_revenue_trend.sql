WITH calendar AS (
    SELECT r.region, d.day AS event_date, coalesce(m.total_revenue, 0) AS revenue
    FROM (SELECT DISTINCT region FROM period_sales) r JOIN period_days d ON true
    LEFT JOIN region_mart m ON m.region IS NOT DISTINCT FROM r.region AND m.event_date = d.day
)
SELECT *,
    sum(revenue) OVER (PARTITION BY region ORDER BY event_date ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY region, date_trunc('month', event_date) ORDER BY event_date)
        AS month_to_date,
    revenue / nullif(lag(revenue, 7) OVER (PARTITION BY region ORDER BY event_date), 0)
        AS week_ratio
FROM calendar
