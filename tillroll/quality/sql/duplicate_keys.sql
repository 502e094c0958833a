-- Null and repeated keys of the nine raw tables.
WITH keys (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'raw_country', city_id, count(*), count(DISTINCT t) FROM raw_country t GROUP BY ALL
    UNION ALL
    SELECT 'raw_franchise', franchise_id, count(*), count(DISTINCT t) FROM raw_franchise t GROUP BY ALL
    UNION ALL
    SELECT 'raw_location', location_id, count(*), count(DISTINCT t) FROM raw_location t GROUP BY ALL
    UNION ALL
    SELECT 'raw_menu', menu_item_id, count(*), count(DISTINCT t) FROM raw_menu t GROUP BY ALL
    UNION ALL
    SELECT 'raw_truck', truck_id, count(*), count(DISTINCT t) FROM raw_truck t GROUP BY ALL
    UNION ALL
    SELECT 'raw_order_header', order_id, count(*), count(DISTINCT t) FROM raw_order_header t GROUP BY ALL
    UNION ALL
    SELECT 'raw_order_detail', order_detail_id, count(*), count(DISTINCT t) FROM raw_order_detail t GROUP BY ALL
    UNION ALL
    SELECT 'raw_customer_loyalty', customer_id, count(*), count(DISTINCT t) FROM raw_customer_loyalty t GROUP BY ALL
    UNION ALL
    SELECT 'raw_truck_reviews', review_id, count(*), count(DISTINCT t) FROM raw_truck_reviews t GROUP BY ALL
)
SELECT *, CASE WHEN key_value IS NULL THEN 'null_key' WHEN distinct_rows > 1 THEN 'conflict' ELSE 'copy' END AS kind
FROM keys WHERE row_count > 1 OR key_value IS NULL
