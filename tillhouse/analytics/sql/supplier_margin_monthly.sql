SELECT date_trunc('month', event_date)::DATE AS sales_month, supplier,
    sum(total_amount) AS total_revenue, sum(cost_price * quantity) AS total_cost,
    total_revenue - total_cost AS gross_margin, 100 * gross_margin / total_revenue AS margin_pct,
    count(*) - count(cost_price * quantity) AS uncosted_sales
FROM active_sales GROUP BY 1, 2
