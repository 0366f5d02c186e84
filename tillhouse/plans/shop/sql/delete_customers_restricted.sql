SELECT customer_id, customer_name, count(order_id) AS order_count,
       if(count(order_id) = 0, 'deleted', 'blocked') AS outcome
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
WHERE signup_date < DATE '2023-01-01'
GROUP BY customer_id, customer_name
