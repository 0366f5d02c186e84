SELECT order_id, customer_id, customer_name, order_date, status, total
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
