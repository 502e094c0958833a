-- Units, revenue, cost and margin per month, city and item.
SELECT CAST(year(month_start_date) AS INTEGER) AS year, 'Q' || quarter(month_start_date) AS quarter,
    monthname(month_start_date) AS month_name, month_start_date, city, country,
    menu_item_name, item_category, item_subcategory, truck_brand_name,
    CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
    CAST(sum(line_price) AS DECIMAL(20, 2)) AS total_revenue,
    CAST(sum(cogs_amount) AS DECIMAL(20, 2)) AS total_cogs,
    CAST(total_revenue - total_cogs AS DECIMAL(20, 2)) AS total_margin,
    CAST(CAST(total_margin * 100 AS HUGEINT) * 100000 // nullif(CAST(total_revenue * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS margin_pct
FROM report_lines
GROUP BY month_start_date, city, country, menu_item_name, item_category, item_subcategory, truck_brand_name
