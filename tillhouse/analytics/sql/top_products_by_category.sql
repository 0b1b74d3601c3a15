SELECT sales_month, category,
    (row_number() OVER (PARTITION BY sales_month, category ORDER BY revenue DESC, product_id))::INT
        AS revenue_rank,
    product_id, revenue, transactions,
    revenue / nullif(sum(revenue) OVER (PARTITION BY sales_month, category), 0) AS revenue_share
FROM (
    SELECT date_trunc('month', event_date)::DATE AS sales_month, category, product_id,
        round(sum(total_amount), 2) AS revenue, count(*) AS transactions
    FROM sales WHERE event_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
QUALIFY revenue_rank <= 10
