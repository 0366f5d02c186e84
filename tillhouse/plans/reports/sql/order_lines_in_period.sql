SELECT order_id, customer_name, order_date, status, total,
       count(*) OVER (PARTITION BY order_id) AS line_count
FROM shop_orders JOIN shop_customers USING (customer_id) JOIN shop_order_items USING (order_id)
WHERE year(order_date) = 2024 AND quarter(order_date) = 2
