-- Every delivery of the menu, cleaned and with the health metrics flattened.
SELECT menu_id, menu_type_id, trim(menu_type, ' ') AS menu_type, trim(truck_brand_name, ' ') AS truck_brand_name,
    menu_item_id, trim(menu_item_name, ' ') AS menu_item_name, trim(item_category, ' ') AS item_category,
    trim(item_subcategory, ' ') AS item_subcategory,
    try_cast(round(cost_of_goods_usd, 2) AS DECIMAL(10, 2)) AS cost_of_goods_usd,
    try_cast(round(sale_price_usd, 2) AS DECIMAL(10, 2)) AS sale_price_usd,
    coalesce(metrics ->> 'is_dairy_free_flag', '') = 'Y' AS is_dairy_free_flag,
    coalesce(metrics ->> 'is_gluten_free_flag', '') = 'Y' AS is_gluten_free_flag,
    coalesce(metrics ->> 'is_healthy_flag', '') = 'Y' AS is_healthy_flag,
    coalesce(metrics ->> 'is_nut_free_flag', '') = 'Y' AS is_nut_free_flag,
    CASE WHEN json_type(metrics, '$.ingredients') = 'ARRAY' THEN coalesce(
        array_to_string([coalesce(entry, '') FOR entry IN metrics ->> '$.ingredients[*]'], ', '), ''
    ) END AS ingredients,
    coalesce(load_ts, TIMESTAMP '2022-01-01') AS load_ts
FROM (
    SELECT *, try_cast(menu_item_health_metrics_obj AS JSON) -> '$.menu_item_health_metrics[0]' AS metrics
    FROM (SELECT * FROM raw_menu UNION ALL BY NAME SELECT * FROM raw_menu_reloads)
)
