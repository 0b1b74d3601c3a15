SELECT * EXCLUDE (row_id, day, is_early) REPLACE (day AS event_date),
    TIMESTAMPTZ '2024-09-01 02:00:00+00' AS _updated_at
FROM current_rows
