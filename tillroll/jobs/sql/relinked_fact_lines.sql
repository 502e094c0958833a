-- The fact's lines linked to the final menu and members, beside their first cost.
SELECT f.order_detail_id, m.menu_item_id, m.valid_from AS menu_valid_from, c.customer_id, f.quantity, f.line_price,
    try_cast(CAST(m.cost_of_goods_usd AS DECIMAL(19, 2)) * f.quantity AS DECIMAL(10, 2)) AS cogs_amount,
    f.cogs_amount AS previous_cogs, f._dw_load_ts, TIMESTAMP '2023-02-02' AS _dw_update_ts
FROM fact_lines f
JOIN usable_lines l ON l.order_detail_id = f.order_detail_id
JOIN usable_headers h ON h.order_id = f.order_id
LEFT JOIN (SELECT * FROM menu_history WHERE is_current) m ON m.menu_item_id = l.menu_item_id
LEFT JOIN (SELECT * FROM latest_members WHERE NOT is_deleted) c ON c.customer_id = h.customer_id
