-- Order headers with trimmed text and repaired types.
SELECT * REPLACE (
    trim(discount_id, ' ') AS discount_id, trim(order_channel, ' ') AS order_channel,
    trim(order_currency, ' ') AS order_currency,
    try_cast(round(location_id) AS BIGINT) AS location_id,
    CASE WHEN regexp_full_match(served_ts, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)? *')
         THEN try_cast(left(trim(served_ts, ' '), 26) AS TIMESTAMP) END AS served_ts,
    try_cast(round(order_amount, 2) AS DECIMAL(10, 2)) AS order_amount,
    try_cast(round(order_total, 2) AS DECIMAL(10, 2)) AS order_total,
    CASE WHEN regexp_full_match(order_tax_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(order_tax_amount AS DECIMAL(10, 2)) END AS order_tax_amount,
    CASE WHEN regexp_full_match(order_discount_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(order_discount_amount AS DECIMAL(10, 2)) END AS order_discount_amount
), TIMESTAMP '2023-02-01' AS _load_ts, 'ORDER_HEADER' AS _source_table
FROM raw_order_header
