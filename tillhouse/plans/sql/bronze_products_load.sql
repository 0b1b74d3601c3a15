SELECT *, TIMESTAMPTZ '2024-09-01 02:00:00+00' AS _ingested_at FROM products
