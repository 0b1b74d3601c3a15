SELECT *, 'kept' AS merge_action
FROM early_region_mart ANTI JOIN region_mart USING (event_date, region)
UNION ALL
SELECT *, 'updated' FROM region_mart SEMI JOIN early_region_mart USING (event_date, region)
UNION ALL
SELECT *, 'inserted' FROM region_mart ANTI JOIN early_region_mart USING (event_date, region)
