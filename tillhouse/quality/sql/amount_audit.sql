SELECT transaction_id, discount_amount,
    quantity * unit_price * discount_pct / 100 AS expected_discount,
    abs(discount_amount - expected_discount) > 0.011 AS discount_wrong,
    total_amount, quantity * unit_price - discount_amount AS expected_total,
    abs(total_amount - expected_total) > 0.011 AS total_wrong
FROM sales
WHERE quantity IS NOT NULL AND discount_pct IS NOT NULL AND isfinite(unit_price)
    AND isfinite(discount_amount) AND (discount_wrong OR total_wrong)
