SELECT * EXCLUDE (as_of) FROM category_marts
WHERE event_date IS NOT NULL AND category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_date, category ORDER BY as_of = 'now' DESC) = 1
