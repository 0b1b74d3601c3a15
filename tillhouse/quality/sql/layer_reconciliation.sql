SELECT ingestion_date,
    CASE
        WHEN transaction_id IS NULL THEN 'null_key'
        WHEN row_id NOT IN (SELECT row_id FROM current_rows) THEN 'superseded'
        WHEN NOT _is_valid THEN 'invalid'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN is_active IS NOT TRUE THEN 'inactive_product'
        WHEN cost_price IS NULL OR quantity IS NULL THEN 'no_cost'
        ELSE 'costed'
    END AS fate,
    count(*) AS row_count, coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS amount
FROM flagged b LEFT JOIN current_products p ON b.product_id = p.product_id
GROUP BY 1, 2
