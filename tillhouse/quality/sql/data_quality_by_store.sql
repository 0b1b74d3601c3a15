SELECT store_id, count(*) AS transactions,
    count(*) FILTER (coalesce(replace(customer_id, ' ', ''), '') = '') AS bad_customer,
    count(*) FILTER ((isfinite(total_amount) AND total_amount > 0) IS NOT TRUE) AS bad_amount,
    count(*) FILTER (day IS NULL) AS bad_date,
    count(*) FILTER ((region IN ('North', 'South', 'East', 'West', 'Central')) IS NOT TRUE)
        AS bad_region,
    count(*) FILTER ((quantity > 0) IS NOT TRUE) AS bad_quantity,
    count(*) FILTER ((discount_pct BETWEEN 0 AND 100) IS NOT TRUE) AS bad_discount,
    count(*) FILTER ((payment_method IN ('Credit Card', 'Debit Card', 'Cash', 'Online Transfer'))
        IS NOT TRUE) AS bad_payment,
    avg(_is_valid::INT) AS valid_share
FROM current_rows GROUP BY store_id
