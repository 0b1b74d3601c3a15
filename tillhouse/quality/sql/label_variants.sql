WITH spellings AS (
    SELECT field_name, spelling, count(*) AS transactions, sum(total_amount) AS revenue
    FROM sales UNPIVOT (spelling FOR field_name IN (region, category, payment_method))
    GROUP BY ALL
)
SELECT field_name, spelling,
    first_value(spelling) OVER (PARTITION BY field_name, lower(strip_accents(trim(spelling, ' ')))
        ORDER BY transactions DESC, spelling) AS usual_spelling,
    transactions, revenue
FROM spellings QUALIFY spelling <> usual_spelling
