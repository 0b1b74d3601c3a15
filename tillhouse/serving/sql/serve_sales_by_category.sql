SELECT * REPLACE (strftime(event_date, '%Y-%m-%d') AS event_date) FROM category_mart
WHERE event_date BETWEEN DATE '2024-06-15' AND DATE '2024-07-15'
