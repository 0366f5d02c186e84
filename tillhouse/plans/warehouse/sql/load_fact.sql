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
), keyed AS (
    SELECT item_id, order_id, product_id,
           (SELECT max(customer_key) FROM dim_customer AS d
            WHERE d.customer_id = staged.customer_id AND is_active) AS customer_key,
           (SELECT max(product_key) FROM dim_product AS d
            WHERE d.product_id = staged.product_id AND is_active) AS product_key,
           CASE WHEN year(order_date) = 2024
                THEN CAST(strftime(order_date, '%Y%m%d') AS INTEGER) END AS date_key,
           quantity, amount
    FROM staged
)
SELECT item_id, order_id, customer_key, product_key, date_key, quantity, amount,
       CASE WHEN held.order_id IS NOT NULL THEN 'already_loaded'
            WHEN customer_key IS NULL THEN 'no_customer'
            WHEN product_key IS NULL THEN 'no_product'
            WHEN date_key IS NULL THEN 'no_date'
            WHEN abs(amount) >= 100000000 THEN 'overflow'
            ELSE 'loaded' END AS outcome
FROM keyed LEFT JOIN held USING (order_id, product_id)
