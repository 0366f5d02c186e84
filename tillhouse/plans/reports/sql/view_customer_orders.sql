SELECT order_id, customer_id, customer_name, city, state_code, order_date, status, total
FROM shop_orders JOIN shop_customers USING (customer_id)
