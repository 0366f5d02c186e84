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
), stored AS (
    SELECT 'stg_sales' AS table_name, false AS standing, amount FROM staged
    UNION ALL SELECT 'fact_sales', true, amount FROM fact_sales
    UNION ALL SELECT 'fact_sales', false, amount FROM appended
    UNION ALL SELECT 'dim_customer', true, NULL FROM dim_customer
    UNION ALL SELECT 'dim_customer', false, NULL FROM (
        SELECT customer_id FROM staged EXCEPT SELECT customer_id FROM dim_customer WHERE is_active
    )
    UNION ALL SELECT 'dim_product', true, NULL FROM dim_product
    UNION ALL SELECT 'dim_product', false, NULL FROM (
        SELECT product_id FROM staged EXCEPT SELECT product_id FROM dim_product WHERE is_active
    )
)
SELECT table_name, count(*) FILTER (standing) AS rows_before, count(standing) AS rows_after,
       sum(amount) AS amount_after
FROM (VALUES ('stg_sales'), ('dim_customer'), ('dim_product'), ('fact_sales')) AS t (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
