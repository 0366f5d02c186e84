SELECT customer_id, customer_name, order_id, order_date, total
FROM shop_orders JOIN shop_customers USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
