WITH sums AS (
    SELECT order_id, CAST(sum(quantity) AS BIGINT) AS units,
           sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity) AS line_value
    FROM shop_order_items
    GROUP BY order_id
), recomputed AS (
    SELECT order_id, total AS old_total,
           CAST(if(abs(line_value) >= 100000000, total, line_value) AS DECIMAL(10, 2)) AS total
    FROM shop_orders LEFT JOIN sums USING (order_id)
)
SELECT *, total IS DISTINCT FROM old_total AS changed FROM recomputed
