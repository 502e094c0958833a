-- The staged rows that a first load cannot use, by reason. Copies of a line without a header count once.
WITH unusable (table_name, key_value, lacks_header) AS (
    SELECT 'stg_location', location_id, false FROM staged_places ANTI JOIN usable_places USING (location_id)
    UNION ALL
    SELECT 'stg_menu', menu_item_id, false FROM staged_items ANTI JOIN usable_items USING (menu_item_id)
    UNION ALL
    SELECT 'stg_customer_loyalty', customer_id, false FROM staged_members ANTI JOIN usable_members USING (customer_id)
    UNION ALL
    SELECT 'stg_order_header', order_id, false FROM staged_headers ANTI JOIN usable_headers USING (order_id)
    UNION ALL
    SELECT 'stg_order_detail', order_detail_id, order_detail_id IN (SELECT order_detail_id FROM usable_lines)
    FROM staged_lines ANTI JOIN fact_lines USING (order_detail_id)
)
SELECT table_name, count(u.table_name) FILTER (key_value IS NULL) AS null_key_rows,
    count(key_value) FILTER (NOT lacks_header) AS conflict_rows,
    count(DISTINCT key_value) FILTER (lacks_header) AS no_header_rows,
    count(DISTINCT key_value) AS rejected_keys
FROM unnest(
    ['stg_location', 'stg_menu', 'stg_customer_loyalty', 'stg_order_header', 'stg_order_detail']
) names (table_name)
LEFT JOIN unusable u USING (table_name)
GROUP BY table_name
