WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(exact) OVER best_first AS through,
        sum(exact) OVER () AS total
    FROM (
        SELECT product_id, round(sum(total_amount), 2) AS revenue, revenue::DECIMAL(30, 2) AS exact
        FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
    )
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, through::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (through - exact) * 100 < total * 80 THEN 'A'
        WHEN (through - exact) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
