WITH priced AS (
    SELECT s.event_date, s.category, s.total_amount, s.quantity, p.cost_price, p.is_active
    FROM sales s
    JOIN product_snapshots p ON s.product_id = p.product_id AND p.snapshot_date <= s.event_date
    QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY snapshot_date DESC,
        launch_date DESC NULLS LAST, cost_price DESC NULLS LAST, is_active DESC NULLS LAST) = 1
)
SELECT event_date, category, sum(total_amount) AS total_revenue,
    sum(cost_price * quantity) AS total_cost, total_revenue - total_cost AS gross_margin,
    100 * gross_margin / total_revenue AS margin_pct
FROM priced WHERE is_active GROUP BY event_date, category
