WITH compared AS (
    SELECT s.transaction_id, s.product_id, s.total_amount, count(p.product_id) AS listings,
        bool_and(s.category <> p.category) AS disputed,
        bool_and(s.event_date < p.launch_date) AS too_early
    FROM sales s LEFT JOIN products p ON s.product_id = p.product_id GROUP BY ALL
)
SELECT product_id, issue, count(*) AS transactions, sum(total_amount) AS revenue
FROM (
    SELECT *, 'unknown' AS issue FROM compared WHERE listings = 0
    UNION ALL SELECT *, 'other_category' FROM compared WHERE disputed
    UNION ALL SELECT *, 'before_launch' FROM compared WHERE too_early
)
GROUP BY ALL
