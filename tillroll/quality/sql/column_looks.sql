-- How many values of each text or double column are numbers, times or JSON objects.
SELECT table_name, column_name, count(value) AS filled,
    count(*) FILTER (regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) AS number_count,
    count(*) FILTER (
        if(column_type = 'DOUBLE', try_cast(value AS DOUBLE) % 1 = 0, regexp_full_match(value, ' *[+-]?\d+ *'))
    ) AS whole_count,
    count(try_cast(trim(value, ' ') AS TIMESTAMP)) FILTER (
        regexp_full_match(value, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)? *')
    ) AS time_count,
    count(*) FILTER (trim(value, ' ') LIKE '{%}') AS object_count,
    CASE WHEN whole_count > filled / 2 THEN 'whole' WHEN number_count > filled / 2 THEN 'number'
         WHEN time_count > filled / 2 THEN 'time' WHEN object_count > filled / 2 THEN 'object'
         ELSE 'text' END AS looks_like
FROM source_columns
LEFT JOIN source_cells USING (table_name, column_name)
WHERE column_type IN ('VARCHAR', 'DOUBLE')
    AND table_name IN ('raw_menu', 'raw_order_header', 'raw_order_detail', 'raw_customer_loyalty', 'raw_country')
GROUP BY table_name, column_name
