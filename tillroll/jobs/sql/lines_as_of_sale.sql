-- Each line with the item version that was valid when it was sold; the first version reaches back.
SELECT order_detail_id, order_ts, l.menu_item_id, valid_from AS menu_valid_from, menu_item_name, sale_price_usd,
    quantity, price AS line_price,
    try_cast(CAST(cost_of_goods_usd AS DECIMAL(19, 2)) * quantity AS DECIMAL(10, 2)) AS cogs_amount
FROM usable_lines l
JOIN usable_headers h USING (order_id)
LEFT JOIN (SELECT *, min(valid_from) OVER (PARTITION BY menu_item_id) AS launched FROM menu_history) m
    ON m.menu_item_id = l.menu_item_id AND order_ts IS NOT NULL AND valid_from <= greatest(order_ts, launched)
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY valid_from DESC) = 1
