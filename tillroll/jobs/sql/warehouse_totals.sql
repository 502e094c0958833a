-- All rows and live rows of the star schema once every delivery is in.
SELECT 'dim_date' AS table_name, 'SUCCEEDED' AS state, count(*) AS row_count, count(*) AS live_count
FROM calendar_with_orders
UNION ALL
SELECT 'dim_location', 'SUCCEEDED', count(*), count(*) FROM usable_places
UNION ALL
SELECT 'dim_menu', 'SUCCEEDED', count(*), count(*) FILTER (is_current) FROM menu_history
UNION ALL
SELECT 'dim_customer', 'SUCCEEDED', count(*), count(*) FILTER (NOT is_deleted) FROM latest_members
UNION ALL
SELECT 'fact_order_line', 'SUCCEEDED', count(*),
    count(f.order_date) FILTER (r.menu_item_id IS NOT NULL AND r.customer_id IS NOT NULL AND location_id IS NOT NULL)
FROM fact_lines f JOIN relinked_fact_lines r USING (order_detail_id)
