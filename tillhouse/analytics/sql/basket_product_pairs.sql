WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    baskets / a.holding AS confidence_ab, baskets / b.holding AS confidence_ba,
    confidence_ab / (b.holding / (SELECT count(DISTINCT basket) FROM basket_items)) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY 1, 2, a.holding, b.holding HAVING count(*) >= 3
