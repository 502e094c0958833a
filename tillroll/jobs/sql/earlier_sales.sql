-- What a first load makes of the earlier lines and headers alone.
SELECT order_detail_id, menu_item_id, customer_id, location_id, order_ts, quantity, price AS line_price
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM earlier_lines WHERE order_detail_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY order_detail_id) = 1
)
JOIN (
    SELECT * FROM (SELECT DISTINCT * FROM earlier_headers) QUALIFY count(*) OVER (PARTITION BY order_id) = 1
) USING (order_id)
