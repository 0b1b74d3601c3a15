SELECT region, sum(total_amount) AS revenue,
    row_number() OVER (ORDER BY round(revenue, 2) DESC, region NULLS LAST)::INT AS revenue_rank
FROM sales GROUP BY region
