SELECT _ingested_at, event_date, count(DISTINCT transaction_id) AS transactions,
    count(*) FILTER (moved) AS moved_out
FROM (
    SELECT _ingested_at, transaction_id, day AS event_date, false AS moved FROM version_steps
    UNION ALL
    SELECT _ingested_at, transaction_id, previous_day, previous_day IS DISTINCT FROM day
    FROM version_steps WHERE NOT is_first
)
GROUP BY ALL
