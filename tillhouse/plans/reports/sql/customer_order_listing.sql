SELECT customer_id, customer_name, order_id, status, total
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
