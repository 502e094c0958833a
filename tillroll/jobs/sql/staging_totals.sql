-- Rows and null values of the six staged tables. `counts` lists the rows, then each column's values.
WITH counted (table_name, counts) AS (
    SELECT 'stg_country', [UNPACK(COLUMNS(*))] FROM (SELECT count(*), count(COLUMNS(*)) FROM staged_countries)
    UNION ALL
    SELECT 'stg_location', [UNPACK(COLUMNS(*))] FROM (SELECT count(*), count(COLUMNS(*)) FROM staged_places)
    UNION ALL
    SELECT 'stg_menu', [UNPACK(COLUMNS(*))] FROM (SELECT count(*), count(COLUMNS(*)) FROM staged_items)
    UNION ALL
    SELECT 'stg_order_header', [UNPACK(COLUMNS(*))] FROM (SELECT count(*), count(COLUMNS(*)) FROM staged_headers)
    UNION ALL
    SELECT 'stg_order_detail', [UNPACK(COLUMNS(*))] FROM (SELECT count(*), count(COLUMNS(*)) FROM staged_lines)
    UNION ALL
    SELECT 'stg_customer_loyalty', [UNPACK(COLUMNS(*))] FROM (SELECT count(*), count(COLUMNS(*)) FROM staged_members)
)
SELECT table_name, 'SUCCEEDED' AS state, counts[1] AS row_count,
    CAST(counts[1] * len(counts) - list_sum(counts) AS BIGINT) AS null_cells
FROM counted
