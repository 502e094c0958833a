-- Total revenue in the report, the fact and staging.
SELECT 'REPORTING_VIEW' AS source, CAST(sum(total_revenue) AS DECIMAL(20, 2)) AS total_revenue FROM monthly_menu_sales
UNION ALL SELECT 'FACT_TABLE', CAST(sum(line_price) AS DECIMAL(20, 2)) FROM fact_lines
UNION ALL SELECT 'STAGING', CAST(sum(price) AS DECIMAL(20, 2)) FROM staged_lines
