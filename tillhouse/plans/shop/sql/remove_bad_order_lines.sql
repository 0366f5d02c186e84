WITH judged AS (
    SELECT order_id, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value,
           quantity <= 0 OR abs(value) >= 100000000
               OR product_id NOT IN (SELECT product_id FROM shop_products) AS is_bad
    FROM shop_order_items
), counted AS (
    SELECT order_id, count(*) FILTER (is_bad) AS removed_lines,
           count(*) FILTER (NOT is_bad) AS kept_lines, total AS old_total,
           sum(value) FILTER (NOT is_bad) AS line_value
    FROM shop_orders LEFT JOIN judged USING (order_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (line_value),
       CAST(if(removed_lines = 0 OR abs(line_value) >= 100000000, old_total, line_value)
            AS DECIMAL(10, 2)) AS total
FROM counted
