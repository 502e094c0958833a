-- One row for each order line and delivery of corrections in which the line's rows agree.
SELECT *
FROM (SELECT DISTINCT * FROM line_deliveries WHERE order_detail_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY order_detail_id, load_ts) = 1 AND load_ts IS NOT NULL
