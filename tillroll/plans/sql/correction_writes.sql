-- The fact row that each accepted correction writes.
SELECT l.order_detail_id, l.order_id, m.menu_item_id, c.customer_id, p.location_id,
    CASE WHEN year(h.order_ts) BETWEEN 2019 AND 2025 THEN CAST(h.order_ts AS DATE) END AS order_date,
    h.truck_id, l.discount_id, h.order_channel, l.line_number, l.quantity, l.unit_price, l.price AS line_price,
    try_cast(CAST(m.cost_of_goods_usd AS DECIMAL(19, 2)) * l.quantity AS DECIMAL(10, 2)) AS cogs_amount,
    l.order_item_discount_amount AS discount_amount, h.order_amount, h.order_tax_amount, h.order_total,
    l.load_ts AS _dw_load_ts, l.load_ts AS _dw_update_ts
FROM accepted_corrections l
JOIN usable_headers h ON h.order_id = l.order_id
LEFT JOIN usable_items m ON m.menu_item_id = l.menu_item_id
LEFT JOIN usable_members c ON c.customer_id = h.customer_id
LEFT JOIN usable_places p ON p.location_id = h.location_id
