SELECT 'shop_products' AS table_name, product_id AS row_id, 'category_id' AS column_name,
       category_id AS missing_key, 'shop_categories' AS parent_table
FROM shop_products ANTI JOIN shop_categories USING (category_id)
UNION ALL SELECT 'shop_orders', order_id, 'customer_id', customer_id, 'shop_customers'
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
UNION ALL SELECT 'shop_order_items', item_id, 'order_id', order_id, 'shop_orders'
FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'shop_order_items', item_id, 'product_id', product_id, 'shop_products'
FROM shop_order_items ANTI JOIN shop_products USING (product_id)
UNION ALL SELECT 'fact_sales', sale_key, 'customer_key', customer_key, 'dim_customer'
FROM fact_sales ANTI JOIN dim_customer USING (customer_key)
UNION ALL SELECT 'fact_sales', sale_key, 'product_key', product_key, 'dim_product'
FROM fact_sales ANTI JOIN dim_product USING (product_key)
UNION ALL SELECT 'fact_sales', sale_key, 'date_key', date_key, 'dim_date'
FROM fact_sales
WHERE date_key NOT IN (
    SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER)
    FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS days (day)
)
