SELECT transaction_id, min(transaction_id) OVER purchase AS original_id, customer_id, event_date,
    total_amount, count(*) OVER purchase AS set_size
FROM sales
WHERE store_id IS NOT NULL AND event_date IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL
WINDOW purchase AS (
    PARTITION BY customer_id, store_id, event_date, product_id, quantity, total_amount)
QUALIFY transaction_id <> original_id
