-- What trimming does to each text column of trucks, owners and reviews.
SELECT table_name, column_name, count(c.table_name) AS row_count,
    count(*) FILTER (value != trim(value, ' ')) AS trimmed_count,
    count(*) FILTER (trim(value, ' ') = '') AS empty_count,
    count(c.table_name) - count(value) AS null_count,
    CAST(coalesce(sum(length(trim(value, ' '))), 0) AS BIGINT) AS text_length
FROM source_columns
LEFT JOIN source_cells c USING (table_name, column_name)
WHERE column_type = 'VARCHAR' AND table_name IN ('raw_truck', 'raw_franchise', 'raw_truck_reviews')
GROUP BY ALL
