WITH marked AS (
    SELECT *, ingestion_date BETWEEN DATE '2024-06-10' AND DATE '2024-06-16' AS is_retracted
    FROM bronze_transactions WHERE transaction_id IS NOT NULL
),
remaining AS (
    SELECT * FROM marked WHERE NOT is_retracted
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY _ingested_at DESC, row_id DESC) = 1
)
SELECT transaction_id,
    CASE WHEN r.row_id IS NULL THEN 'deleted' WHEN r.row_id = c.row_id THEN 'kept'
        ELSE 'restored' END AS outcome,
    c.total_amount AS old_amount, r.total_amount AS new_amount, r._ingested_at AS new_ingested_at
FROM current_rows c LEFT JOIN remaining r USING (transaction_id)
WHERE transaction_id IN (SELECT transaction_id FROM marked WHERE is_retracted)
