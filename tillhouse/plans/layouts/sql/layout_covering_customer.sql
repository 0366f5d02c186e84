SELECT order_id, customer_id, order_date, total, status
FROM shop_orders
WHERE customer_id = (
    SELECT customer_id FROM shop_orders GROUP BY ALL ORDER BY count(*) DESC, customer_id LIMIT 1
)
