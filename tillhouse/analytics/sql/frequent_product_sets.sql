WITH RECURSIVE holdings AS (
    SELECT basket, [product_id] AS ids FROM basket_items
    UNION ALL
    SELECT h.basket, list_append(h.ids, i.product_id)
    FROM holdings h JOIN basket_items i ON h.basket = i.basket AND i.product_id > h.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY h.ids, i.product_id) >= 10
)
SELECT array_to_string(ids, '|') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets,
    baskets / (SELECT count(DISTINCT basket) FROM basket_items) AS support
FROM holdings WHERE len(ids) > 1 GROUP BY ids
