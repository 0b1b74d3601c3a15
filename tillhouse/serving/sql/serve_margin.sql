SELECT * REPLACE (strftime(event_date, '%Y-%m-%d') AS event_date) FROM margin_mart
WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
