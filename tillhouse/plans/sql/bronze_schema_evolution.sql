SELECT * EXCLUDE (row_id) FROM bronze_transactions
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '2024-09-01 02:00:00+00' AS _ingested_at, 'extended' AS _source_file,
    DATE '2024-09-01' AS ingestion_date
FROM extended_transactions
