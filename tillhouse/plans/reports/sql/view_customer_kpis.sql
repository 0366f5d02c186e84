SELECT customer_id, customer_name, city, state_code, count(order_id) AS order_count,
       sum(total) AS total_revenue, CAST(sum(total) AS DOUBLE) / count(total) AS mean_ticket,
       coalesce(sum(total) FILTER (status = 'delivered'), 0) AS confirmed_revenue,
       coalesce(sum(total) FILTER (status = 'cancelled'), 0) AS lost_revenue,
       max(order_date) AS last_order_date
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
GROUP BY ALL
