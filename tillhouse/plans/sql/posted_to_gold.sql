WITH posted AS (
    SELECT * FROM accepted_posts
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY staged_at DESC, request_id DESC) = 1
),
all_sales AS (
    SELECT try_cast(event_date AS DATE) AS event_date, region, total_amount, quantity, discount_pct
    FROM posted
    WHERE replace(customer_id, ' ', '') <> '' AND isfinite(total_amount) AND total_amount > 0
    UNION ALL
    SELECT event_date, region, total_amount, quantity, discount_pct
    FROM sales ANTI JOIN posted USING (transaction_id)
)
SELECT event_date, region, sum(total_amount) AS total_revenue, count(*)::INT AS total_transactions,
    try_cast(sum(quantity) AS INT) AS total_units, avg(discount_pct) AS avg_discount_pct
FROM all_sales GROUP BY ALL
