WITH delivered AS (SELECT * FROM shop_orders WHERE status = 'delivered')
SELECT customer_id, customer_name, count(*) AS order_count,
       CAST(sum(total) AS DOUBLE) / count(total) AS mean_ticket
FROM delivered JOIN shop_customers USING (customer_id)
GROUP BY ALL
HAVING sum(total) * (SELECT count(total) FROM delivered)
     > count(total) * (SELECT sum(total) FROM delivered)
