-- Orders without lines, or more than a cent away from their lines or their own parts.
SELECT order_id, count(order_detail_id) AS line_count, order_amount,
    CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) AS lines_amount,
    CAST(order_amount - lines_amount AS DECIMAL(20, 2)) AS amount_gap,
    CAST(order_total - order_amount - order_tax_amount + order_discount_amount AS DECIMAL(20, 2)) AS total_gap
FROM usable_headers LEFT JOIN usable_lines USING (order_id)
GROUP BY order_id, order_amount, order_total, order_tax_amount, order_discount_amount
HAVING line_count = 0 OR abs(amount_gap) > 0.01 OR abs(total_gap) > 0.01
