SELECT state_code, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total) FILTER (status = 'delivered'), 0) AS confirmed_revenue
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
GROUP BY state_code
