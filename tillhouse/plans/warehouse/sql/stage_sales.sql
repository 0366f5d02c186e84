-- Leaves out loaded_at, which is the time of the run.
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
SELECT * EXCLUDE (item_id) FROM staged
