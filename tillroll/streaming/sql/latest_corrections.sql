-- The newest write of each corrected line, and whether the first load lacked it.
SELECT order_detail_id, menu_item_id, quantity, line_price, cogs_amount, _dw_update_ts,
    order_detail_id NOT IN (SELECT order_detail_id FROM fact_lines) AS is_new
FROM correction_writes
QUALIFY _dw_update_ts = max(_dw_update_ts) OVER (PARTITION BY order_detail_id)
