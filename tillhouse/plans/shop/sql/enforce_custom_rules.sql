WITH states (code) AS (
    SELECT unnest(string_split(
        'AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' '
    ))
), candidates AS (
    SELECT target_table AS table_name, request_id, state_code, customer_name, product_name,
           if(regexp_full_match(stock, '-?[0-9]+'), TRY_CAST(stock AS INTEGER), NULL) AS stock,
           if(regexp_full_match(quantity, '-?[0-9]+'), TRY_CAST(quantity AS INTEGER), NULL)
               AS quantity
    FROM insert_requests
    UNION ALL BY NAME
    SELECT 'shop_customers' AS table_name, state_code, customer_name FROM shop_customers
    UNION ALL BY NAME SELECT 'shop_products' AS table_name, product_name, stock FROM shop_products
    UNION ALL BY NAME SELECT 'shop_orders' AS table_name, total FROM shop_orders
    UNION ALL BY NAME SELECT 'shop_order_items' AS table_name, quantity FROM shop_order_items
), rules (table_name, rule_name) AS (
    VALUES ('shop_customers', 'valid_state'), ('shop_customers', 'named_customer'),
           ('shop_products', 'stock_floor'), ('shop_products', 'named_product'),
           ('shop_orders', 'total_floor'), ('shop_order_items', 'quantity_limit')
), judged AS (
    SELECT table_name, rule_name, request_id,
           CASE rule_name WHEN 'valid_state' THEN state_code NOT IN (SELECT code FROM states)
                          WHEN 'named_customer' THEN customer_name = ''
                          WHEN 'stock_floor' THEN stock < 0
                          WHEN 'named_product' THEN product_name = ''
                          WHEN 'total_floor' THEN total < 0
                          ELSE quantity > 1000 END AS breaks
    FROM rules LEFT JOIN candidates USING (table_name)
)
SELECT table_name, rule_name, count(*) FILTER (breaks AND request_id IS NULL) AS stored_violations,
       CASE WHEN stored_violations > 0 THEN 'refused'
            WHEN rule_name = 'named_product' THEN 'dropped' ELSE 'enforced' END AS outcome,
       if(outcome = 'enforced', count(request_id) FILTER (breaks), 0) AS rejected_requests,
       if(outcome = 'enforced', min(request_id) FILTER (breaks), NULL) AS first_request_id
FROM judged
GROUP BY table_name, rule_name
