WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM basket_items
),
links AS (
    SELECT a.product_id AS here, b.product_id AS there
    FROM held a JOIN held b ON a.basket = b.basket AND a.product_id <> b.product_id
    GROUP BY 1, 2, a.holding, b.holding
    HAVING count(*) >= 3 AND 10 * count(*) >= greatest(a.holding, b.holding)
),
reach AS (
    SELECT DISTINCT product_id, product_id AS reached FROM basket_items
    UNION
    SELECT product_id, there FROM reach JOIN links ON here = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
