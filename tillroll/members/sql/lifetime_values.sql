-- Each usable member's orders, spend and most-bought brand, with name and address masked.
WITH brands AS (
    SELECT customer_id, truck_brand_name AS top_brand
    FROM fact_lines JOIN usable_items USING (menu_item_id)
    WHERE truck_brand_name IS NOT NULL GROUP BY customer_id, truck_brand_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, truck_brand_name) = 1
)
SELECT customer_id, '**MASKED**' AS last_name, '**MASKED**' AS e_mail, city, favourite_brand,
    count(DISTINCT order_id) AS order_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2)) AS revenue,
    CAST(coalesce(sum(cogs_amount), 0) AS DECIMAL(20, 2)) AS cogs, CAST(revenue - cogs AS DECIMAL(20, 2)) AS margin,
    top_brand
FROM usable_members LEFT JOIN fact_lines USING (customer_id) LEFT JOIN brands USING (customer_id)
GROUP BY customer_id, city, favourite_brand, top_brand
