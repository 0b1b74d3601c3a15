WITH known AS (
    SELECT * EXCLUDE (row_id, _ingested_at, _source_file, ingestion_date, day, _is_valid, is_early)
    FROM current_rows
),
corrections AS (
    SELECT * EXCLUDE (stage_id) FROM staged_transactions
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY transaction_id)
)
SELECT *, 'kept' AS merge_action FROM known ANTI JOIN corrections USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM corrections ANTI JOIN known USING (transaction_id)
UNION ALL
SELECT k.* REPLACE (c.quantity AS quantity, c.unit_price AS unit_price,
    c.discount_pct AS discount_pct, c.discount_amount AS discount_amount,
    c.total_amount AS total_amount), 'updated'
FROM known k JOIN corrections c ON k.transaction_id = c.transaction_id
