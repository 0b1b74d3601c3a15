SELECT fields.*, (row_number() OVER states)::INT AS version_no, _ingested_at AS valid_from,
    lead(_ingested_at) OVER states AS valid_to, valid_to IS NULL AS is_current
FROM version_steps WHERE previous IS DISTINCT FROM fields
WINDOW states AS (PARTITION BY transaction_id ORDER BY _ingested_at)
