WITH held AS (
    SELECT DISTINCT order_id, product_id FROM fact_sales JOIN dim_product USING (product_key)
), customers AS (
    SELECT customer_id, max(customer_key) AS customer_key
    FROM dim_customer WHERE is_active GROUP BY customer_id
), products AS (
    SELECT product_id, max(product_key) AS product_key
    FROM dim_product WHERE is_active GROUP BY product_id
)
SELECT item_id, order_id, customer_key, product_key,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, quantity,
       TRY_CAST(CAST(unit_price AS DECIMAL(20, 2)) * quantity AS DECIMAL(10, 2)) AS amount
FROM shop_order_items
JOIN shop_orders USING (order_id)
JOIN customers USING (customer_id)
JOIN products USING (product_id)
ANTI JOIN held USING (order_id, product_id)
WHERE status = 'delivered' AND year(order_date) = 2024 AND amount IS NOT NULL
