SELECT *, TIMESTAMPTZ '2024-09-01 02:00:00+00' AS _ingested_at, 'staging' AS _source_file,
    DATE '2024-09-01' AS ingestion_date
FROM staged_transactions
UNION ALL
SELECT *, TIMESTAMPTZ '2024-09-02 02:00:00+00', 'staging', DATE '2024-09-02'
FROM staged_transactions
