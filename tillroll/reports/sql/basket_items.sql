-- The distinct matched items of each order.
SELECT DISTINCT order_id, menu_item_id FROM fact_lines WHERE menu_item_id IS NOT NULL
