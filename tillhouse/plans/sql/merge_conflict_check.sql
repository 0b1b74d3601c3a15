SELECT transaction_id, count(*) AS source_rows,
    count(DISTINCT (event_date, store_id, region, customer_id, product_id, product_name, category,
        quantity, unit_price, discount_pct, discount_amount, total_amount, payment_method)
    ) AS distinct_versions,
    max(stage_id) AS last_stage_id,
    CASE WHEN transaction_id IN (SELECT transaction_id FROM current_rows)
        THEN 'ambiguous_match' ELSE 'duplicate_insert' END AS conflict
FROM staged_transactions GROUP BY transaction_id HAVING count(*) > 1
