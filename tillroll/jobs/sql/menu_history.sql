-- Each item's first accepted row, and from each version on the next row with a known value changed.
WITH RECURSIVE openings AS (
    SELECT menu_item_id, min(load_ts) AS load_ts FROM accepted_menu_deliveries GROUP BY menu_item_id
    UNION ALL
    SELECT held.menu_item_id, min(sent.load_ts)
    FROM openings
    JOIN accepted_menu_deliveries held USING (menu_item_id, load_ts)
    JOIN accepted_menu_deliveries sent ON sent.menu_item_id = held.menu_item_id AND sent.load_ts > held.load_ts
    WHERE sent.menu_item_name != held.menu_item_name OR sent.item_category != held.item_category OR
        sent.item_subcategory != held.item_subcategory OR sent.cost_of_goods_usd != held.cost_of_goods_usd OR
        sent.sale_price_usd != held.sale_price_usd
    GROUP BY held.menu_item_id
)
SELECT menu_item_id, menu_id, menu_type_id, menu_type, truck_brand_name, menu_item_name, item_category,
    item_subcategory, cost_of_goods_usd, sale_price_usd, is_dairy_free_flag, is_gluten_free_flag, is_healthy_flag,
    is_nut_free_flag, ingredients, load_ts AS valid_from,
    lead(load_ts, 1, TIMESTAMP '9999-12-31') OVER versions AS valid_to,
    lead(load_ts) OVER versions IS NULL AS is_current,
    load_ts AS _dw_load_ts, coalesce(lead(load_ts) OVER versions, load_ts) AS _dw_update_ts
FROM openings
JOIN accepted_menu_deliveries USING (menu_item_id, load_ts)
WINDOW versions AS (PARTITION BY menu_item_id ORDER BY load_ts)
