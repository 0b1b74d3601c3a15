SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, (DATE '2024-08-01' - max(event_date))::INT AS recency_days,
        count(DISTINCT event_date)::INT AS frequency, round(sum(total_amount), 2) AS spend
    FROM period_sales GROUP BY customer_id
)
