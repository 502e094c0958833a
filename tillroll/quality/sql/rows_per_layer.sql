-- The rows of every table after a first load.
SELECT 'raw' AS layer, 'raw_country' AS table_name, count(*) AS row_count FROM raw_country
UNION ALL SELECT 'raw', 'raw_location', count(*) FROM raw_location
UNION ALL SELECT 'raw', 'raw_menu', count(*) FROM raw_menu
UNION ALL SELECT 'raw', 'raw_customer_loyalty', count(*) FROM raw_customer_loyalty
UNION ALL SELECT 'raw', 'raw_order_header', count(*) FROM raw_order_header
UNION ALL SELECT 'raw', 'raw_order_detail', count(*) FROM raw_order_detail
UNION ALL SELECT 'staging', 'stg_country', count(*) FROM staged_countries
UNION ALL SELECT 'staging', 'stg_location', count(*) FROM staged_places
UNION ALL SELECT 'staging', 'stg_menu', count(*) FROM staged_items
UNION ALL SELECT 'staging', 'stg_customer_loyalty', count(*) FROM staged_members
UNION ALL SELECT 'staging', 'stg_order_header', count(*) FROM staged_headers
UNION ALL SELECT 'staging', 'stg_order_detail', count(*) FROM staged_lines
UNION ALL SELECT 'warehouse', 'dim_date', count(*) FROM calendar_with_orders
UNION ALL SELECT 'warehouse', 'dim_location', count(*) FROM usable_places
UNION ALL SELECT 'warehouse', 'dim_menu', count(*) FROM usable_items
UNION ALL SELECT 'warehouse', 'dim_customer', count(*) FROM usable_members
UNION ALL SELECT 'warehouse', 'fact_order_line', count(*) FROM fact_lines
UNION ALL SELECT 'report', 'rpt_monthly_menu_sales', count(*) FROM monthly_menu_sales
