SELECT order_id, customer_name, order_date, status, total
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE year(order_date) = 2024 AND quarter(order_date) = 1
