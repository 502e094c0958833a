-- The report over the corrected fact, with the latest delivery that moved a line into or out of each month.
WITH moves AS (
    SELECT _dw_update_ts,
        [order_date, lag(order_date) OVER (PARTITION BY order_detail_id ORDER BY _dw_update_ts)] AS days
    FROM (SELECT * FROM fact_lines UNION ALL SELECT * FROM correction_writes)
),
months AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month_start_date, max(_dw_update_ts) AS refreshed_ts
    FROM (SELECT _dw_update_ts, unnest(days) AS day FROM moves) GROUP BY ALL
)
SELECT CAST(year(month_start_date) AS INTEGER) AS year, 'Q' || quarter(month_start_date) AS quarter,
    monthname(month_start_date) AS month_name, month_start_date, city, country,
    menu_item_name, item_category, item_subcategory, truck_brand_name,
    CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
    CAST(sum(line_price) AS DECIMAL(20, 2)) AS total_revenue,
    CAST(sum(cogs_amount) AS DECIMAL(20, 2)) AS total_cogs,
    CAST(total_revenue - total_cogs AS DECIMAL(20, 2)) AS total_margin,
    CAST(CAST(total_margin * 100 AS HUGEINT) * 100000 // nullif(CAST(total_revenue * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS margin_pct,
    max(refreshed_ts) AS refreshed_ts
FROM corrected_fact_lines
JOIN usable_items USING (menu_item_id)
JOIN usable_places USING (location_id)
JOIN months ON month_start_date = date_trunc('month', order_date)
GROUP BY month_start_date, city, country, menu_item_name, item_category, item_subcategory, truck_brand_name
