SELECT _ingested_at AS changed_at, 'insert' AS change_type, fields.* FROM version_steps
WHERE is_first
UNION ALL
SELECT _ingested_at, 'update_preimage', previous.* FROM version_steps
WHERE NOT is_first AND previous IS DISTINCT FROM fields
UNION ALL
SELECT _ingested_at, 'update_postimage', fields.* FROM version_steps
WHERE NOT is_first AND previous IS DISTINCT FROM fields
