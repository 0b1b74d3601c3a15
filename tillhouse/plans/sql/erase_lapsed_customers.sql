SELECT * REPLACE (
    CASE WHEN replace(customer_id, ' ', '') <> ''
        AND max(_ingested_at) OVER (PARTITION BY customer_id) < TIMESTAMPTZ '2024-03-01 00:00:00+00'
    THEN 'ERASED' ELSE customer_id END AS customer_id
)
FROM bronze_transactions
