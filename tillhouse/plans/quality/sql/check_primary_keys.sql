WITH wanted AS (
    SELECT target_table,
           CASE target_table WHEN 'shop_customers' THEN customer_id
                             WHEN 'shop_products' THEN product_id
                             WHEN 'shop_orders' THEN order_id
                             ELSE item_id END AS key_value,
           min(request_id) AS first_request_id, count(*) AS request_count
    FROM insert_requests
    WHERE target_table IN ('shop_customers', 'shop_products', 'shop_orders', 'shop_order_items')
    GROUP BY ALL
), taken (target_table, key_value) AS (
    SELECT 'shop_customers', customer_id FROM shop_customers
    UNION ALL SELECT 'shop_products', product_id FROM shop_products
    UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
    UNION ALL SELECT 'shop_order_items', item_id FROM shop_order_items
)
SELECT wanted.*, taken.key_value IS NOT NULL AS already_stored
FROM wanted LEFT JOIN taken USING (target_table, key_value)
WHERE wanted.key_value IS NULL OR request_count > 1 OR already_stored
