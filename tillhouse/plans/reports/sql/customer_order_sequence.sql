SELECT order_id, customer_id, customer_name, order_date, total,
       row_number() OVER oldest AS order_no, row_number() OVER newest AS recency_no,
       CAST(ntile(3) OVER oldest AS INTEGER) AS stage_no
FROM shop_orders JOIN shop_customers USING (customer_id)
WINDOW oldest AS (PARTITION BY customer_id ORDER BY order_date, order_id),
       newest AS (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC)
