SELECT event_date, region, total_transactions::BIGINT AS stale_transactions,
    total_revenue AS stale_revenue,
    EXISTS (FROM region_mart n WHERE n.event_date IS NOT DISTINCT FROM o.event_date)
        AS date_survives
FROM early_region_mart o
WHERE NOT EXISTS (FROM region_mart n WHERE n.event_date IS NOT DISTINCT FROM o.event_date
    AND n.region IS NOT DISTINCT FROM o.region)
