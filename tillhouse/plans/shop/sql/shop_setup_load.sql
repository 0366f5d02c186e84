WITH categories AS (
    SELECT * FROM shop_categories WHERE length(category_name) <= 50
), customers AS (
    SELECT * FROM shop_customers
    WHERE length(customer_name) <= 100 AND coalesce(length(email), 0) <= 100
      AND coalesce(length(city), 0) <= 50 AND coalesce(length(state_code), 0) <= 2
), products AS (
    SELECT * FROM shop_products SEMI JOIN categories USING (category_id)
    WHERE length(product_name) <= 100 AND price > 0
), headers AS (
    SELECT * FROM shop_orders SEMI JOIN customers USING (customer_id)
    WHERE status IN ('pending', 'approved', 'shipped', 'delivered', 'cancelled')
), items AS (
    SELECT * FROM shop_order_items
    SEMI JOIN headers USING (order_id)
    SEMI JOIN products USING (product_id)
    WHERE quantity > 0
), counts (table_name, input_rows, loaded_rows) AS (
    VALUES
    ('shop_categories', (SELECT count(*) FROM shop_categories), (SELECT count(*) FROM categories)),
    ('shop_customers', (SELECT count(*) FROM shop_customers), (SELECT count(*) FROM customers)),
    ('shop_products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM products)),
    ('shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM headers)),
    ('shop_order_items', (SELECT count(*) FROM shop_order_items), (SELECT count(*) FROM items))
)
SELECT *, input_rows - loaded_rows AS rejected_rows FROM counts
