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
), steps (step_no, table_name, standing, added, updated) AS (
    SELECT 1, 'shop_orders', count(*), 0,
           count(*) FILTER (status = 'pending' AND DATE '2025-01-15' - order_date > 30)
    FROM shop_orders
    UNION ALL SELECT 2, 'stg_orders', 0, count(*), 0
    FROM shop_orders JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 3, 'stg_sales', 0, count(*), 0 FROM staged
    UNION ALL SELECT 4, 'dim_customer', (SELECT count(*) FROM dim_customer), count(*), 0 FROM (
        SELECT customer_id FROM staged EXCEPT SELECT customer_id FROM dim_customer WHERE is_active
    )
    UNION ALL SELECT 5, 'dim_product', (SELECT count(*) FROM dim_product), count(*), 0 FROM (
        SELECT product_id FROM staged EXCEPT SELECT product_id FROM dim_product WHERE is_active
    )
    UNION ALL SELECT 6, 'fact_sales', (SELECT count(*) FROM fact_sales), count(*), 0 FROM appended
)
SELECT run_no, step_no, table_name,
       if(run_no = 1 OR table_name = 'stg_sales', added + updated, 0) AS affected_rows,
       standing + added AS stored_rows
FROM steps, (VALUES (1), (2)) AS runs (run_no)
