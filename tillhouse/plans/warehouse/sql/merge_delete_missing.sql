SELECT customer_key, customer_id, count(sale_key) AS fact_rows,
       if(count(sale_key) = 0, 'deleted', 'blocked') AS outcome
FROM dim_customer LEFT JOIN fact_sales USING (customer_key)
WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers)
GROUP BY customer_key, customer_id
