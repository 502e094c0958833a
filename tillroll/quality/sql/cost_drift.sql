-- Stored cost of goods against the cost by the current menu, per item.
SELECT menu_item_id, count(*) AS line_count, count(*) FILTER (abs(cogs_amount - recomputed) > 0.01) AS off_lines,
    count(*) - count(cogs_amount + recomputed) AS unknown_lines,
    CAST(sum(cogs_amount) AS DECIMAL(20, 2)) AS stored_cogs,
    CAST(sum(recomputed) AS DECIMAL(20, 2)) AS recomputed_cogs, if(off_lines = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT menu_item_id, cogs_amount, CAST(cost_of_goods_usd AS DECIMAL(19, 2)) * quantity AS recomputed
    FROM fact_lines JOIN menu_history USING (menu_item_id) WHERE is_current
)
GROUP BY menu_item_id
