SELECT order_id, order_date, total, lag(total) OVER in_turn AS previous_total,
       lead(total) OVER in_turn AS next_total,
       CAST(total - previous_total AS DECIMAL(12, 2)) AS total_change
FROM shop_orders
WHERE status = 'delivered'
WINDOW in_turn AS (ORDER BY order_date, order_id)
