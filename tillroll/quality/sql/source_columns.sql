-- The name and type of every column of the nine raw tables.
SELECT 'raw_country' AS table_name, column_name, column_type FROM (DESCRIBE raw_country)
UNION ALL
SELECT 'raw_franchise' AS table_name, column_name, column_type FROM (DESCRIBE raw_franchise)
UNION ALL
SELECT 'raw_location' AS table_name, column_name, column_type FROM (DESCRIBE raw_location)
UNION ALL
SELECT 'raw_menu' AS table_name, column_name, column_type FROM (DESCRIBE raw_menu)
UNION ALL
SELECT 'raw_truck' AS table_name, column_name, column_type FROM (DESCRIBE raw_truck)
UNION ALL
SELECT 'raw_order_header' AS table_name, column_name, column_type FROM (DESCRIBE raw_order_header)
UNION ALL
SELECT 'raw_order_detail' AS table_name, column_name, column_type FROM (DESCRIBE raw_order_detail)
UNION ALL
SELECT 'raw_customer_loyalty' AS table_name, column_name, column_type FROM (DESCRIBE raw_customer_loyalty)
UNION ALL
SELECT 'raw_truck_reviews' AS table_name, column_name, column_type FROM (DESCRIBE raw_truck_reviews)
