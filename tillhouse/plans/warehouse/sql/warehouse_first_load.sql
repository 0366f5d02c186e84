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
)
SELECT row_number() OVER (ORDER BY order_date, item_id) AS sale_key, order_id,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
       customer_id, customer_name, city, state_code, product_id, product_name, category_name,
       list_price, quantity, CAST(amount AS DECIMAL(10, 2)) AS amount
FROM staged
WHERE year(order_date) = 2024 AND abs(amount) < 100000000
