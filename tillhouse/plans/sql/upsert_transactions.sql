WITH batches AS (
    SELECT * EXCLUDE (_source_file, ingestion_date, day, _is_valid) FROM flagged
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY is_early, transaction_id ORDER BY _ingested_at DESC, row_id DESC) = 1
),
earlier AS (SELECT * EXCLUDE (is_early) FROM batches WHERE is_early),
later AS (SELECT * EXCLUDE (is_early) FROM batches WHERE NOT is_early)
SELECT *, 'kept' AS merge_action FROM earlier ANTI JOIN later USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM later SEMI JOIN earlier USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM later ANTI JOIN earlier USING (transaction_id)
