WITH versions AS (
    SELECT *, struct_pack(transaction_id, event_date, store_id, region, customer_id, product_id,
        product_name, category, quantity, unit_price, discount_pct, discount_amount, total_amount,
        payment_method) AS fields
    FROM bronze_transactions WHERE transaction_id IS NOT NULL
),
-- The rows with which a file delivered some values for the first time.
novel AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY fields, _source_file ORDER BY _ingested_at, row_id) = 1
),
correction AS (
    SELECT * FROM novel
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY _ingested_at DESC, row_id DESC) = 1
)
SELECT v.transaction_id, c._ingested_at AS corrected_at, c.total_amount AS corrected_amount,
    v._ingested_at AS reloaded_at, v.total_amount AS current_amount,
    n._ingested_at AS first_loaded_at
FROM versions v
JOIN correction c ON c.transaction_id = v.transaction_id AND c.fields IS DISTINCT FROM v.fields
JOIN novel n ON n.fields IS NOT DISTINCT FROM v.fields
    AND n._source_file IS NOT DISTINCT FROM v._source_file
WHERE v.row_id IN (SELECT row_id FROM current_rows)
