SELECT 'bronze_sales_transactions' AS table_name, 'ingestion_date' AS partition_column,
    count(*) AS row_count
FROM bronze_transactions
UNION ALL SELECT 'silver_sales_transactions', 'event_date', count(*) FROM current_rows
UNION ALL SELECT 'gold_daily_sales_by_region', 'event_date', count(*) FROM region_mart
UNION ALL SELECT 'gold_daily_sales_by_category', 'event_date', count(*) FROM category_mart
