SELECT * EXCLUDE (day, is_early) REPLACE (day AS event_date),
    count(*) OVER (PARTITION BY transaction_id, _ingested_at) AS tied_rows
FROM flagged
QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY transaction_id)
