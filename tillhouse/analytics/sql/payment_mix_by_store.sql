SELECT store_id, event_date,
    sum(if(payment_method = 'Credit Card', total_amount, 0)) AS credit_card,
    sum(if(payment_method = 'Debit Card', total_amount, 0)) AS debit_card,
    sum(if(payment_method = 'Cash', total_amount, 0)) AS cash,
    sum(if(payment_method = 'Online Transfer', total_amount, 0)) AS online_transfer,
    sum(if(payment_method IN ('Credit Card', 'Debit Card', 'Cash', 'Online Transfer'),
        0, total_amount)) AS other_methods,
    sum(total_amount) AS revenue
FROM sales GROUP BY ALL
