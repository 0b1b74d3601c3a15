SELECT * FROM (
    SELECT coalesce(o.event_date, n.event_date) AS event_date,
        coalesce(o.region, n.region) AS region,
        coalesce(o.total_transactions, 0)::BIGINT AS old_transactions,
        coalesce(n.total_transactions, 0)::BIGINT AS new_transactions,
        round(coalesce(o.total_revenue, 0), 2) AS old_revenue,
        round(coalesce(n.total_revenue, 0), 2) AS new_revenue
    FROM early_region_mart o
    FULL JOIN region_mart n ON o.event_date = n.event_date
        AND o.region IS NOT DISTINCT FROM n.region
)
WHERE event_date < DATE '2024-06-01'
    AND (old_transactions <> new_transactions OR old_revenue <> new_revenue)
