SELECT category, count(*) AS observations,
    covar_pop(ln(quantity), discount_pct) / var_pop(discount_pct) AS slope,
    avg(ln(quantity)) - slope * avg(discount_pct) AS intercept,
    CASE WHEN count(DISTINCT quantity) > 1 THEN corr(ln(quantity), discount_pct) ^ 2 END
        AS r_squared
FROM sales WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 100
GROUP BY category HAVING count(*) >= 30 AND count(DISTINCT discount_pct) > 1
