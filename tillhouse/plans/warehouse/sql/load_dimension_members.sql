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
), customers AS (
    SELECT DISTINCT customer_id, customer_name, city, state_code FROM staged
    WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE is_active)
), products AS (
    SELECT DISTINCT product_id, product_name, category_name, list_price FROM staged
    WHERE product_id NOT IN (SELECT product_id FROM dim_product WHERE is_active)
), added AS (
    SELECT 'customer' AS dimension, customer_id AS source_id,
           greatest((SELECT coalesce(max(customer_key), 0) FROM dim_customer),
                    (SELECT max(customer_key) FROM fact_sales))
           + row_number() OVER (ORDER BY customer_id) AS surrogate_key,
           customer_name AS member_name, city, state_code, NULL AS category_name, NULL AS price
    FROM customers
    UNION ALL
    SELECT 'product', product_id,
           greatest((SELECT coalesce(max(product_key), 0) FROM dim_product),
                    (SELECT max(product_key) FROM fact_sales))
           + row_number() OVER (ORDER BY product_id),
           product_name, NULL, NULL, category_name, list_price
    FROM products
)
SELECT *, DATE '2025-01-15' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_active
FROM added
