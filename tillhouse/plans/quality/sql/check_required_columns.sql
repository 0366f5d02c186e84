WITH required (target_table, column_names) AS (
    VALUES ('shop_customers', ['customer_id', 'customer_name', 'signup_date']),
           ('shop_products', ['product_id', 'product_name', 'category_id', 'price', 'stock']),
           ('shop_orders', ['order_id', 'customer_id', 'order_date', 'status']),
           ('shop_order_items', ['item_id', 'order_id', 'product_id', 'quantity', 'unit_price'])
), cells AS (
    UNPIVOT (
        SELECT request_id, target_table, omitted_columns,
               COLUMNS(* EXCLUDE (request_id, target_table, omitted_columns)) IS NULL
        FROM insert_requests
    )
    ON COLUMNS(* EXCLUDE (request_id, target_table, omitted_columns))
    INTO NAME column_name VALUE is_missing
)
SELECT request_id, column_name, target_table,
       coalesce(list_contains(omitted_columns, column_name), false) AS omitted,
       CASE WHEN omitted AND column_name = 'stock' THEN '0'
            WHEN omitted AND column_name = 'status' THEN 'pending' END AS default_value,
       default_value IS NULL AS violation
FROM cells JOIN required USING (target_table)
WHERE is_missing AND list_contains(column_names, column_name)
