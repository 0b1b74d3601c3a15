WITH deliveries AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS delivery
    FROM product_snapshots GROUP BY snapshot_date
),
chosen AS (
    SELECT * FROM product_snapshots JOIN deliveries USING (snapshot_date)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, delivery
        ORDER BY launch_date DESC NULLS LAST,
        cost_price DESC NULLS LAST, is_active DESC NULLS LAST, supplier DESC NULLS LAST) = 1
),
stretches AS (
    SELECT product_id, supplier, cost_price, is_active, stretch,
        min(snapshot_date) AS valid_from, max(delivery) AS last_delivery
    FROM (
        SELECT *, delivery - row_number() OVER (
            PARTITION BY product_id, supplier, cost_price, is_active ORDER BY delivery) AS stretch
        FROM chosen
    )
    GROUP BY ALL
)
SELECT product_id, valid_from, d.snapshot_date AS valid_to, valid_to IS NULL AS is_current,
    supplier, cost_price, is_active
FROM stretches LEFT JOIN deliveries d ON d.delivery = last_delivery + 1
