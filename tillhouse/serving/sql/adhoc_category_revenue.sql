SELECT category, sum(total_revenue) AS revenue, avg(avg_unit_price) AS avg_price,
    row_number() OVER (ORDER BY round(revenue, 2) DESC, category NULLS LAST)::INT AS revenue_rank
FROM category_mart GROUP BY category
