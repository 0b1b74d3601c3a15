SELECT file_name, line_no,
    CASE
        WHEN line_no = 1 THEN CASE WHEN raw_line <> 'transaction_id,event_date,store_id,region,'
            || 'customer_id,product_id,product_name,category,quantity,unit_price,discount_pct,'
            || 'discount_amount,total_amount,payment_method' THEN 'header' END
        WHEN len(f) < 14 THEN 'too_few_fields'
        WHEN len(f) > 14 THEN 'too_many_fields'
        WHEN list_bool_or([n IS NOT NULL
                AND NOT (regexp_full_match(n, '[+-]?\d+') AND try_cast(n AS INT) IS NOT NULL)
                FOR n IN [f[9], f[11]]])
            OR list_bool_or([NOT regexp_full_match(n, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                FOR n IN [f[10], f[12], f[13]]])
        THEN 'bad_number'
    END AS reason,
    raw_line
FROM line_fields WHERE reason IS NOT NULL
