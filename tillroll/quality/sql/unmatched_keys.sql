-- The item and member ids that fact rows name without finding them.
WITH gaps (dimension, key_value, line_price, order_ts) AS (
    SELECT 'dim_menu', l.menu_item_id, line_price, order_ts
    FROM fact_lines f JOIN usable_headers USING (order_id) JOIN usable_lines l USING (order_detail_id)
    WHERE f.menu_item_id IS NULL
    UNION ALL
    SELECT 'dim_customer', h.customer_id, line_price, order_ts
    FROM fact_lines f JOIN usable_headers h USING (order_id)
    WHERE f.customer_id IS NULL
)
SELECT dimension, key_value, count(*) AS line_count, CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2)) AS revenue,
    min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM gaps WHERE key_value IS NOT NULL GROUP BY dimension, key_value
