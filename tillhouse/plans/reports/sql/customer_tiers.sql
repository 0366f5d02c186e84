SELECT customer_id, customer_name, count(order_id) AS order_count, sum(total) AS total_spend,
       CASE WHEN order_count > 3 THEN 'vip' WHEN order_count > 0 THEN 'regular' ELSE 'new' END
           AS tier
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
GROUP BY customer_id, customer_name
