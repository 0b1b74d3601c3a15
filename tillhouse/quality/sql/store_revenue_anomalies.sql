WITH takings AS (
    SELECT store_id, event_date, isodow(event_date) AS weekday,
        round(sum(total_amount), 2) AS revenue
    FROM period_sales WHERE store_id IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT store_id, weekday, median(revenue) AS usual_revenue, mad(revenue) AS spread
    FROM takings GROUP BY ALL HAVING count(*) >= 8
)
SELECT store_id, event_date, revenue, usual_revenue,
    (revenue - usual_revenue) / (1.4826 * spread) AS score
FROM takings JOIN usual USING (store_id, weekday) WHERE spread > 0 AND abs(score) > 3.5
