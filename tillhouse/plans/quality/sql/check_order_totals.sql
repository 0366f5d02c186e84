WITH sums AS (
    SELECT order_id, CAST(sum(quantity) AS BIGINT) AS units,
           sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity) AS line_value
    FROM shop_order_items
    GROUP BY order_id
)
SELECT order_id, status, total, units, line_value, total - line_value AS difference,
       CASE WHEN shop_orders.order_id IS NULL THEN 'no_order'
            WHEN sums.order_id IS NULL THEN 'no_lines'
            WHEN total IS NULL THEN 'no_total'
            WHEN total <> line_value THEN 'differs'
            ELSE 'agrees' END AS finding
FROM shop_orders FULL JOIN sums USING (order_id)
