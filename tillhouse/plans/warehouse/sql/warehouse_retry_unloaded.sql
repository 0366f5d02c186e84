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
), retried AS (
    SELECT *, abs(amount) < 100000000 AS fits
    FROM staged ANTI JOIN held USING (order_id, product_id)
    WHERE item_id NOT IN (SELECT item_id FROM appended)
)
SELECT item_id, order_id, customer_id, product_id,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, quantity, amount,
       if(fits, 'loaded', 'overflow') AS outcome,
       CASE WHEN fits THEN (SELECT coalesce(max(sale_key), 0) FROM fact_sales)
                           + (SELECT count(*) FROM appended)
                           + row_number() OVER (PARTITION BY fits ORDER BY order_date, item_id)
       END AS sale_key
FROM retried
