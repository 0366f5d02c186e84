WITH sums AS (
    SELECT order_id, CAST(sum(quantity) AS BIGINT) AS units,
           sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity) AS line_value
    FROM shop_order_items
    GROUP BY order_id
)
SELECT order_id, status, units, line_value FROM shop_orders JOIN sums USING (order_id)
