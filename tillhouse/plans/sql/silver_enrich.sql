SELECT t.* EXCLUDE (row_id, day, is_early) REPLACE (day AS event_date),
    TIMESTAMPTZ '2024-09-01 02:00:00+00' AS _updated_at, p.supplier, p.cost_price, p.is_active
FROM current_rows t LEFT JOIN current_products p ON t.product_id = p.product_id
