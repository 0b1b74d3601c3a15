-- Exponential smoothing written out as a weighted sum.
WITH demand AS (
    SELECT product_id, sum(quantity) AS units,
        event_date - lag(event_date, 1, DATE '2023-11-30') OVER in_order AS gap,
        pow(0.9, count(*) OVER (PARTITION BY product_id) - row_number() OVER in_order)
            * if(row_number() OVER in_order = 1, 1, 0.1) AS weight
    FROM period_sales WHERE quantity > 0 AND product_id IS NOT NULL
    GROUP BY product_id, event_date
    WINDOW in_order AS (PARTITION BY product_id ORDER BY event_date)
)
SELECT product_id, count(*)::INT AS demand_days, sum(weight * units) AS demand_size,
    sum(weight * gap) AS demand_interval, demand_size / demand_interval AS daily_demand
FROM demand GROUP BY product_id
