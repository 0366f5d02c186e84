WITH states AS (
    SELECT unnest(string_split(
        'AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' '
    ))
)
SELECT 'shop_customers' AS table_name, customer_id AS row_id, 'state_code' AS column_name,
       state_code AS bad_value
FROM shop_customers WHERE state_code NOT IN (FROM states)
UNION SELECT 'customer_changes', change_id, 'state_code', state_code
FROM customer_changes WHERE state_code NOT IN (FROM states)
UNION SELECT 'shop_products', product_id, 'price', CAST(price AS VARCHAR)
FROM shop_products WHERE price <= 0
UNION SELECT 'shop_products', product_id, 'stock', CAST(stock AS VARCHAR)
FROM shop_products WHERE stock < 0
UNION SELECT 'product_changes', change_id, 'price', CAST(price AS VARCHAR)
FROM product_changes WHERE price <= 0
UNION SELECT 'shop_orders', order_id, 'total', CAST(total AS VARCHAR)
FROM shop_orders WHERE total < 0
UNION SELECT 'shop_orders', order_id, 'status', status
FROM shop_orders WHERE status NOT IN ('pending', 'approved', 'shipped', 'delivered', 'cancelled')
UNION SELECT 'shop_order_items', item_id, 'quantity', CAST(quantity AS VARCHAR)
FROM shop_order_items WHERE quantity <= 0
UNION SELECT 'sale_requests', request_id, 'quantity', CAST(quantity AS VARCHAR)
FROM sale_requests WHERE quantity <= 0
UNION SELECT 'sale_requests', request_id, 'price', CAST(price AS VARCHAR)
FROM sale_requests WHERE price <= 0
