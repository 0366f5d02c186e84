WITH staged AS (
    SELECT item_id, order_id, customer_id, customer_name, city, state_code, product_id,
           product_name, category_name, price AS list_price, order_date, quantity,
           CAST(CAST(unit_price AS DECIMAL(20, 2)) * quantity AS DECIMAL(20, 2)) AS amount
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
    WHERE status = 'delivered'
), held AS (
    SELECT DISTINCT order_id, product_id FROM fact_sales JOIN dim_product USING (product_key)
), appended AS (
    SELECT * FROM staged ANTI JOIN held USING (order_id, product_id)
    WHERE year(order_date) = 2024 AND abs(amount) < 100000000
), customers AS (
    SELECT customer_id, arg_max(valid_from, customer_key) AS since
    FROM dim_customer WHERE is_active GROUP BY customer_id
), products AS (
    SELECT product_id, arg_max(valid_from, product_key) AS since
    FROM dim_product WHERE is_active GROUP BY product_id
)
SELECT (SELECT coalesce(max(sale_key), 0) FROM fact_sales)
           + row_number() OVER (ORDER BY order_date, item_id) AS sale_key,
       order_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
       customer_id, coalesce(customers.since, DATE '2025-01-15') AS customer_valid_from,
       product_id, coalesce(products.since, DATE '2025-01-15') AS product_valid_from,
       quantity, CAST(amount AS DECIMAL(10, 2)) AS amount
FROM appended
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
