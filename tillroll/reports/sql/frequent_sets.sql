-- All subsets of all baskets, grown one item at a time, that enough baskets hold.
WITH RECURSIVE subsets AS (
    SELECT order_id, menu_item_id AS largest, CAST(menu_item_id AS TEXT) AS item_ids, 1 AS set_size FROM basket_items
    UNION ALL
    SELECT order_id, menu_item_id, item_ids || ',' || menu_item_id, set_size + 1
    FROM subsets JOIN basket_items USING (order_id) WHERE menu_item_id > largest
    QUALIFY count(*) OVER (PARTITION BY item_ids, menu_item_id) >= 2
)
SELECT item_ids, set_size, count(*) AS order_count FROM subsets GROUP BY ALL
HAVING count(*) >= 2 AND count(*) * 500 >= (SELECT count(DISTINCT order_id) FROM basket_items)
