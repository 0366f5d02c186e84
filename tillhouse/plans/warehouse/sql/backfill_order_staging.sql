-- Leaves out loaded_at, which is the time of the run.
SELECT order_id, customer_id, customer_name, order_date, status, total,
       order_date NOT IN (DATE '2024-01-05', DATE '2024-01-10') AS backfilled
FROM shop_orders JOIN shop_customers USING (customer_id)
