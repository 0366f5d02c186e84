WITH sales AS (
    SELECT DISTINCT *, TRY_CAST(CAST(order_id AS HUGEINT) * 10 AS BIGINT) AS item_id,
           TRY_CAST(CAST(price AS DECIMAL(20, 2)) * quantity AS DECIMAL(10, 2)) AS total
    FROM sale_requests
), checked AS (
    SELECT *,
           CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                     OR quantity IS NULL OR price IS NULL THEN 'missing_value'
                WHEN total IS NULL OR item_id IS NULL THEN 'overflow'
                WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'order_exists'
                WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers)
                    THEN 'unknown_customer'
                WHEN item_id IN (SELECT item_id FROM shop_order_items) THEN 'item_exists'
                WHEN quantity <= 0 THEN 'bad_quantity'
                WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
           END AS fault
    FROM sales
), judged AS (
    SELECT *,
           fault IS NULL
               AND row_number() OVER (PARTITION BY order_id, fault ORDER BY request_id) = 1 AS made
    FROM checked
)
SELECT request_id, order_id, if(made, 'registered', coalesce(fault, 'duplicate_order')) AS outcome,
       if(made, item_id, NULL) AS item_id, if(made, DATE '2025-01-15', NULL) AS order_date,
       if(made, 'approved', NULL) AS status, if(made, total, NULL) AS total
FROM judged
