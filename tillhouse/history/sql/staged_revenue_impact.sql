WITH arriving AS (
    SELECT * FROM staged_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY stage_id DESC) = 1
),
moves AS (
    SELECT event_date, region, -1 AS sign, total_amount FROM sales
    WHERE transaction_id IN (SELECT transaction_id FROM arriving)
    UNION ALL
    SELECT CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2}') AND event_date >= '0001'
        THEN try_cast(event_date AS DATE) END, region, 1, total_amount
    FROM arriving
    WHERE replace(customer_id, ' ', '') <> '' AND isfinite(total_amount) AND total_amount > 0
)
SELECT event_date, region, sum(sign)::BIGINT AS transactions_change,
    round(sum(sign * total_amount), 2) AS revenue_change
FROM moves GROUP BY ALL HAVING transactions_change <> 0 OR revenue_change <> 0
