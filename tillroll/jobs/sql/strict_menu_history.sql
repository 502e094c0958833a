-- A version for each unbroken run of deliveries in which an item has the same tracked values.
WITH sightings AS (
    SELECT *, [menu_item_name, item_category, item_subcategory, cost_of_goods_usd::TEXT, sale_price_usd::TEXT] AS look
    FROM accepted_menu_deliveries
    UNION ALL BY NAME
    (
        SELECT menu_item_id, unnest((SELECT list(DISTINCT load_ts) FROM menu_deliveries)) AS load_ts
        FROM accepted_menu_deliveries
        EXCEPT
        SELECT menu_item_id, load_ts FROM menu_deliveries
    )
),
turns AS (
    SELECT * FROM sightings
    QUALIFY look IS DISTINCT FROM lag(look) OVER (PARTITION BY menu_item_id ORDER BY load_ts)
)
SELECT menu_item_id, menu_id, menu_type_id, menu_type, truck_brand_name, menu_item_name, item_category,
    item_subcategory, cost_of_goods_usd, sale_price_usd, is_dairy_free_flag, is_gluten_free_flag, is_healthy_flag,
    is_nut_free_flag, ingredients, load_ts AS valid_from,
    lead(load_ts, 1, TIMESTAMP '9999-12-31') OVER versions AS valid_to,
    lead(load_ts) OVER versions IS NULL AS is_current,
    load_ts AS _dw_load_ts, coalesce(lead(load_ts) OVER versions, load_ts) AS _dw_update_ts
FROM turns
WINDOW versions AS (PARTITION BY menu_item_id ORDER BY load_ts)
QUALIFY look IS NOT NULL
