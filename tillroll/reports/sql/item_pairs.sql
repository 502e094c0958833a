-- Pairs of items that share a basket, and their lift.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY menu_item_id) AS orders FROM basket_items)
SELECT a.menu_item_id AS item_a, b.menu_item_id AS item_b, count(*) AS pair_orders,
    a.orders AS a_orders, b.orders AS b_orders,
    count(*) * (SELECT count(DISTINCT order_id) FROM basket_items) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.menu_item_id < b.menu_item_id
GROUP BY item_a, item_b, a_orders, b_orders
