SELECT customer_id, customer_name, count(*) AS order_count, sum(total) AS total_spend,
       CAST(sum(total) AS DOUBLE) / count(total) AS mean_ticket, max(total) AS largest_order,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE status = 'delivered'
GROUP BY ALL
HAVING total_spend > 1000
