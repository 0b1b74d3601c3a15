SELECT b._ingested_at, count(*) AS rows_read,
    count(*) FILTER (b.transaction_id IS NULL) AS null_key_rows,
    count(*) FILTER (b.transaction_id IS NOT NULL AND v.row_id IS NULL) AS duplicate_rows,
    count(*) FILTER (is_first) AS inserted,
    count(*) FILTER (NOT is_first AND previous IS DISTINCT FROM fields) AS updated,
    count(*) FILTER (NOT is_first AND previous IS NOT DISTINCT FROM fields) AS unchanged
FROM bronze_transactions b LEFT JOIN version_steps v ON b.row_id = v.row_id
GROUP BY b._ingested_at
