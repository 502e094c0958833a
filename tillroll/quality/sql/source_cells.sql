-- Every value of the nine raw tables as text, nulls included.
SELECT 'raw_country' AS table_name, column_name, value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_country)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_franchise' AS table_name, column_name, value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_franchise)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_location' AS table_name, column_name, value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_location)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_menu' AS table_name, column_name, value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_menu)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_truck' AS table_name, column_name, value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_truck)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_order_header' AS table_name, column_name, value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_order_header)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_order_detail' AS table_name, column_name, value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_order_detail)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_customer_loyalty' AS table_name, column_name, value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_customer_loyalty)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_truck_reviews' AS table_name, column_name, value
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_truck_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
