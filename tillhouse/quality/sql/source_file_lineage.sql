SELECT _source_file, count(*) AS row_count, count(DISTINCT _ingested_at) AS load_count,
    min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
    count(DISTINCT transaction_id) AS transactions,
    count(*) FILTER (row_id IN (SELECT row_id FROM current_rows)) AS current_rows
FROM bronze_transactions GROUP BY _source_file
