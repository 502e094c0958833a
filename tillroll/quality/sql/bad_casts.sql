-- The raw values that cannot be read as what their column stands for.
WITH texts (table_name, column_name, row_id, raw_text, kind) AS (
    SELECT 'raw_order_header', unnest(['served_ts', 'order_tax_amount', 'order_discount_amount']), order_id,
        unnest([served_ts, order_tax_amount, order_discount_amount]), unnest(['time', 'cents', 'cents'])
    FROM raw_order_header
    UNION ALL
    SELECT 'raw_order_detail', 'order_item_discount_amount', order_detail_id, order_item_discount_amount, 'cents'
    FROM raw_order_detail
    UNION ALL
    SELECT 'raw_customer_loyalty', 'children_count', customer_id, children_count, 'whole' FROM raw_customer_loyalty
    UNION ALL
    SELECT 'raw_country', 'city_population', city_id, city_population, 'whole' FROM raw_country
)
SELECT * EXCLUDE (kind)
FROM texts
WHERE raw_text IS NOT NULL AND CASE
    WHEN kind = 'time' THEN try_cast(trim(raw_text, ' ') AS TIMESTAMP) IS NULL
        OR NOT regexp_full_match(raw_text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)? *')
    WHEN NOT regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN true
    WHEN kind = 'cents' THEN try_cast(raw_text AS DECIMAL(10, 2)) IS NULL
    ELSE try_cast(try_cast(raw_text AS DECIMAL(38, 0)) AS BIGINT) IS NULL END
UNION ALL
SELECT 'raw_order_header', 'location_id', order_id, NULL
FROM raw_order_header WHERE location_id IS NOT NULL AND try_cast(round(location_id) AS BIGINT) IS NULL
