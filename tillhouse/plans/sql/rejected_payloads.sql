SELECT request_id, field_name, reason FROM post_fields WHERE reason IS NOT NULL
UNION ALL
SELECT request_id, 'body', 'malformed' FROM posts WHERE sent IS NULL
