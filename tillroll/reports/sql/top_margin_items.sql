-- The ten items with the highest margin percentage.
SELECT menu_item_name, item_category, truck_brand_name, CAST(sum(total_quantity_sold) AS BIGINT) AS qty,
    CAST(sum(total_revenue) AS DECIMAL(20, 2)) AS revenue, CAST(sum(total_margin) AS DECIMAL(20, 2)) AS margin,
    CAST(CAST(margin * 100 AS HUGEINT) * 100000 // nullif(CAST(revenue * 100 AS HUGEINT), 0)
         * 0.001 AS DECIMAL(20, 2)) AS margin_pct
FROM monthly_menu_sales
GROUP BY menu_item_name, item_category, truck_brand_name
ORDER BY 7 DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
LIMIT 10
