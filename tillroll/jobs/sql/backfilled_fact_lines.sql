-- The lines that lacked an item or a member at first and find one in the final dimensions.
SELECT order_detail_id,
    f.menu_item_id IS NULL AND r.menu_item_id IS NOT NULL AS menu_filled,
    f.customer_id IS NULL AND r.customer_id IS NOT NULL AS customer_filled,
    coalesce(f.menu_item_id, r.menu_item_id) AS menu_item_id, coalesce(f.customer_id, r.customer_id) AS customer_id,
    if(menu_filled, r.cogs_amount, f.cogs_amount) AS cogs_amount
FROM fact_lines f
JOIN relinked_fact_lines r USING (order_detail_id)
WHERE menu_filled OR customer_filled
