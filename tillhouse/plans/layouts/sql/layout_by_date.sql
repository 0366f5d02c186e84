SELECT order_id, order_date, status, total
FROM shop_orders
WHERE year(order_date) = 2024 AND quarter(order_date) = 1
