-- Nulls, distinct values, padding and length of each column of the four main tables.
SELECT table_name, column_name, count(c.table_name) AS row_count, count(c.table_name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count,
    if(column_type = 'VARCHAR', count(*) FILTER (value = ''), NULL) AS empty_count,
    if(column_type = 'VARCHAR', max(length(value)), NULL) AS max_length
FROM source_columns
LEFT JOIN source_cells c USING (table_name, column_name)
WHERE table_name IN ('raw_menu', 'raw_order_header', 'raw_order_detail', 'raw_customer_loyalty')
GROUP BY table_name, column_name, column_type
