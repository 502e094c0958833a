-- Cleaned order lines: the extract's without a load_ts, and the corrections with theirs.
SELECT * REPLACE (
    trim(discount_id, ' ') AS discount_id, CAST(quantity AS BIGINT) AS quantity,
    try_cast(round(unit_price, 2) AS DECIMAL(10, 2)) AS unit_price,
    try_cast(round(price, 2) AS DECIMAL(10, 2)) AS price,
    CASE WHEN regexp_full_match(order_item_discount_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(order_item_discount_amount AS DECIMAL(10, 2)) END AS order_item_discount_amount
)
FROM (SELECT * FROM raw_order_detail UNION ALL BY NAME SELECT * FROM raw_order_detail_updates)
