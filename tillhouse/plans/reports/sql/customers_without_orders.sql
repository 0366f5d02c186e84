SELECT customer_id, customer_name, city, signup_date
FROM shop_customers ANTI JOIN shop_orders USING (customer_id)
