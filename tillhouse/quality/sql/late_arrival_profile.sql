SELECT region, (first_seen - day)::INT AS lag_days, count(*) AS transactions,
    sum(count(*)) OVER (PARTITION BY region ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY region) AS cumulative_share
FROM current_rows
JOIN (SELECT transaction_id, min(ingestion_date) AS first_seen FROM bronze_transactions GROUP BY 1)
    USING (transaction_id)
WHERE day IS NOT NULL GROUP BY 1, 2
