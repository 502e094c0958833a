-- Every table tag with the table's rows, and every personal-data tag with the column's values.
WITH objects (table_name, domain, covered) AS (
    SELECT 'stg_menu', 'Product', count(*) FROM staged_items
    UNION ALL SELECT 'dim_menu', 'Product', count(*) FROM usable_items
    UNION ALL SELECT 'stg_customer_loyalty', 'Customer', count(*) FROM staged_members
    UNION ALL SELECT 'dim_customer', 'Customer', count(*) FROM usable_members
    UNION ALL SELECT 'stg_order_header', 'Sales', count(*) FROM staged_headers
    UNION ALL SELECT 'stg_order_detail', 'Sales', count(*) FROM staged_lines
    UNION ALL SELECT 'fact_order_line', 'Sales', count(*) FROM fact_lines
    UNION ALL SELECT 'rpt_monthly_menu_sales', 'Sales', count(*) FROM monthly_menu_sales
),
filled AS (
    SELECT 'stg_customer_loyalty' AS table_name, count(COLUMNS(*)) FROM staged_members
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, count(COLUMNS(*)) FROM usable_members
)
SELECT table_name, NULL::TEXT AS column_name,
    unnest(['DATA_DOMAIN', 'DATA_CLASSIFICATION', 'COST_CENTER']) AS tag_name,
    unnest([domain, if(domain = 'Customer', 'Restricted', 'Internal'), 'FOOD_TRUCKS']) AS tag_value, covered
FROM objects
UNION ALL
SELECT table_name, unnest(['first_name', 'last_name', 'e_mail', 'phone_number', 'birthday_date']), 'PII',
    unnest(['NAME', 'NAME', 'EMAIL', 'PHONE_NUMBER', 'BIRTHDAY']),
    unnest([first_name, last_name, e_mail, phone_number, birthday_date])
FROM filled
