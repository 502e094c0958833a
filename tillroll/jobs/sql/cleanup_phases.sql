-- Staging and the fact before deleting the orders from 2023 on, after a plain merge and after one that deletes.
SELECT 'BEFORE' AS phase, (SELECT count(*) FROM staged_headers) AS header_rows,
    (SELECT count(*) FROM staged_lines) AS detail_rows, count(*) AS fact_rows,
    CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2)) AS fact_revenue
FROM fact_lines
UNION ALL
SELECT 'RERUN', (SELECT count(*) FROM earlier_headers), (SELECT count(*) FROM earlier_lines), count(*),
    CAST(coalesce(sum(if(e.order_detail_id IS NULL, f.line_price, e.line_price)), 0) AS DECIMAL(20, 2))
FROM fact_lines f FULL JOIN earlier_sales e ON e.order_detail_id = f.order_detail_id
UNION ALL
SELECT 'SYNCED', (SELECT count(*) FROM earlier_headers), (SELECT count(*) FROM earlier_lines), count(*),
    CAST(coalesce(sum(line_price), 0) AS DECIMAL(20, 2))
FROM earlier_sales
