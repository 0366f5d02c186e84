SELECT order_id, order_date, total
FROM shop_orders
WHERE status = 'delivered' AND year(order_date) >= 2024
