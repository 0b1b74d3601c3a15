SELECT * FROM region_mart ORDER BY event_date NULLS LAST, region NULLS LAST LIMIT 10
