SELECT grouping(sales_month, region, category)::INT AS grouping_level,
    sales_month, region, category,
    sum(total_amount) AS revenue, count(*) AS transactions, sum(quantity)::BIGINT AS units,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', event_date)::DATE AS sales_month FROM sales)
GROUP BY CUBE (sales_month, region, category) HAVING count(*) > 0
