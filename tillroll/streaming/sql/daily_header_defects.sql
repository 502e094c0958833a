-- Missing ids, unreadable values and unknown references per day of ordering.
WITH readable AS (
    SELECT CAST(order_ts AS DATE) AS order_date, order_id, customer_id,
        try_cast(round(location_id) AS BIGINT) AS location_id,
        regexp_full_match(served_ts, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)? *')
            AND try_cast(trim(served_ts, ' ') AS TIMESTAMP) IS NOT NULL OR served_ts IS NULL AS time_is_fine,
        list_bool_and([
            regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND try_cast(amount AS DECIMAL(10, 2)) IS NOT NULL OR amount IS NULL
            FOR amount IN [order_tax_amount, order_discount_amount]
        ]) AS amounts_are_fine
    FROM raw_order_header
)
SELECT order_date, count(*) AS row_count, count(*) - count(order_id) AS null_ids,
    count(*) FILTER (NOT time_is_fine) AS bad_served, count(*) FILTER (NOT amounts_are_fine) AS bad_amounts,
    count(r.customer_id) - count(c.customer_id) AS unknown_members,
    count(r.location_id) - count(p.location_id) AS unknown_locations
FROM readable r
LEFT JOIN usable_members c ON c.customer_id = r.customer_id
LEFT JOIN usable_places p ON p.location_id = r.location_id
GROUP BY order_date
