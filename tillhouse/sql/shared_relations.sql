WITH
-- Bronze with the parsed day and the validity of each row.
flagged AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2}') AND event_date >= '0001'
            THEN try_cast(event_date AS DATE) END AS day,
        coalesce(replace(customer_id, ' ', '') <> '' AND isfinite(total_amount)
            AND total_amount > 0, false) AS _is_valid,
        _ingested_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' AS is_early
    FROM bronze_transactions
),
current_rows AS (
    SELECT * FROM flagged WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY _ingested_at DESC, row_id DESC) = 1
),
-- What was current before the cutoff.
early_rows AS (
    SELECT * FROM flagged WHERE transaction_id IS NOT NULL AND is_early
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY _ingested_at DESC, row_id DESC) = 1
),
sales AS (SELECT * REPLACE (day AS event_date) FROM current_rows WHERE _is_valid),
early_sales AS (SELECT * REPLACE (day AS event_date) FROM early_rows WHERE _is_valid),
period_sales AS (SELECT * FROM sales WHERE day BETWEEN DATE '2023-12-01' AND DATE '2024-07-31'),
period_days AS (SELECT DATE '2023-12-01' + n::INT AS day FROM range(244) AS t (n)),
current_products AS (
    SELECT * FROM products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY launch_date DESC NULLS LAST,
        cost_price DESC NULLS LAST, is_active DESC NULLS LAST, supplier DESC NULLS LAST) = 1
),
active_sales AS (
    SELECT s.*, p.supplier, p.cost_price
    FROM sales s JOIN current_products p ON s.product_id = p.product_id AND p.is_active
),
-- The marts as they are now and as they were at the cutoff.
sales_then_and_now AS (
    SELECT *, 'now' AS as_of FROM sales UNION ALL SELECT *, 'cutoff' FROM early_sales
),
region_marts AS (
    SELECT as_of, event_date, region, sum(total_amount) AS total_revenue,
        count(*)::INT AS total_transactions, try_cast(sum(quantity) AS INT) AS total_units,
        avg(discount_pct) AS avg_discount_pct
    FROM sales_then_and_now GROUP BY ALL
),
category_marts AS (
    SELECT as_of, event_date, category, sum(total_amount) AS total_revenue,
        count(*)::INT AS total_transactions, try_cast(sum(quantity) AS INT) AS total_units,
        avg(unit_price) AS avg_unit_price
    FROM sales_then_and_now GROUP BY ALL
),
region_mart AS (SELECT * EXCLUDE (as_of) FROM region_marts WHERE as_of = 'now'),
early_region_mart AS (SELECT * EXCLUDE (as_of) FROM region_marts WHERE as_of = 'cutoff'),
category_mart AS (SELECT * EXCLUDE (as_of) FROM category_marts WHERE as_of = 'now'),
margin_mart AS (
    SELECT event_date, category, sum(total_amount) AS total_revenue,
        sum(cost_price * quantity) AS total_cost, total_revenue - total_cost AS gross_margin,
        100 * gross_margin / total_revenue AS margin_pct
    FROM active_sales GROUP BY event_date, category
),
-- Each run's version of a transaction, beside the fields of the version before.
run_versions AS (
    SELECT *, struct_pack(transaction_id, event_date, store_id, region, customer_id, product_id,
        product_name, category, quantity, unit_price, discount_pct, discount_amount, total_amount,
        payment_method) AS fields
    FROM flagged WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, _ingested_at ORDER BY row_id DESC) = 1
),
version_steps AS (
    SELECT *, lag(fields) OVER versions AS previous, lag(day) OVER versions AS previous_day,
        row_number() OVER versions = 1 AS is_first
    FROM run_versions WINDOW versions AS (PARTITION BY transaction_id ORDER BY _ingested_at)
),
basket_items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, day) AS basket, product_id
    FROM sales WHERE store_id IS NOT NULL AND day IS NOT NULL AND product_id IS NOT NULL
),
-- Every line of the till files, cut into its fields.
line_fields AS (
    SELECT *, list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
    ) AS f
    FROM csv_lines WHERE line_no = 1 OR replace(raw_line, ' ', '') <> ''
),
-- Every source field of every post, with its fault if it has one.
posts AS (
    SELECT DISTINCT request_id, received_at,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS sent
    FROM api_payloads
),
post_fields AS (
    SELECT request_id, received_at, field_name, json_type(sent, '$.' || field_name) AS kind,
        json_extract_string(sent, '$.' || field_name) AS content,
        CASE WHEN regexp_full_match(content, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(content AS DOUBLE) END AS amount,
        CASE
            WHEN kind IS NULL OR kind = 'NULL' THEN 'missing'
            WHEN field_name IN ('quantity', 'discount_pct') THEN CASE
                WHEN amount IS NULL OR amount <> floor(amount) THEN 'type'
                WHEN field_name = 'quantity' AND amount NOT BETWEEN 1 AND 2147483647 THEN 'range'
                WHEN field_name = 'discount_pct' AND amount NOT BETWEEN 0 AND 100 THEN 'range' END
            WHEN field_name IN ('unit_price', 'discount_amount', 'total_amount')
                THEN CASE WHEN amount IS NULL THEN 'type' END
            WHEN kind <> 'VARCHAR' THEN 'type'
            WHEN field_name = 'event_date' AND NOT (regexp_full_match(content, '\d{4}-\d{2}-\d{2}')
                AND content >= '0001' AND try_cast(content AS DATE) IS NOT NULL) THEN 'type'
            WHEN field_name = 'region'
                AND content NOT IN ('North', 'South', 'East', 'West', 'Central') THEN 'range'
        END AS reason
    FROM (
        SELECT *, unnest(['transaction_id', 'event_date', 'store_id', 'region', 'customer_id',
            'product_id', 'product_name', 'category', 'quantity', 'unit_price', 'discount_pct',
            'discount_amount', 'total_amount', 'payment_method']) AS field_name
        FROM posts WHERE sent IS NOT NULL
    )
),
accepted_posts AS (
    SELECT request_id, received_at AS staged_at,
        sent ->> 'transaction_id' AS transaction_id, sent ->> 'event_date' AS event_date,
        sent ->> 'store_id' AS store_id, sent ->> 'region' AS region,
        sent ->> 'customer_id' AS customer_id, sent ->> 'product_id' AS product_id,
        sent ->> 'product_name' AS product_name, sent ->> 'category' AS category,
        try_cast(sent ->> 'quantity' AS INT) AS quantity,
        try_cast(sent ->> 'unit_price' AS DOUBLE) AS unit_price,
        try_cast(sent ->> 'discount_pct' AS INT) AS discount_pct,
        try_cast(sent ->> 'discount_amount' AS DOUBLE) AS discount_amount,
        try_cast(sent ->> 'total_amount' AS DOUBLE) AS total_amount,
        sent ->> 'payment_method' AS payment_method
    FROM posts
    WHERE request_id IN (SELECT request_id FROM post_fields GROUP BY ALL HAVING count(reason) = 0)
)
