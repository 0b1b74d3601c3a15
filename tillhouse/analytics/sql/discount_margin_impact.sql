SELECT category, discount_pct, count(*) AS transactions, sum(quantity)::BIGINT AS units,
    sum(total_amount) AS revenue, coalesce(sum(discount_amount), 0) AS discount_given,
    revenue - sum(cost_price * quantity) AS gross_margin,
    count(*) FILTER (cost_price * quantity - total_amount > 0.005) AS below_cost
FROM active_sales WHERE quantity IS NOT NULL AND isfinite(cost_price) GROUP BY 1, 2
