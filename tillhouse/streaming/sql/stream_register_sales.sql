WITH sales AS (
    SELECT *, TRY_CAST(CAST(order_id AS HUGEINT) * 10 AS BIGINT) AS item_id,
           TRY_CAST(CAST(price AS DECIMAL(20, 2)) * quantity AS DECIMAL(10, 2)) AS total
    FROM sale_requests
)
SELECT order_id, request_id, customer_id, DATE '2025-01-15' AS order_date, 'approved' AS status,
       total, item_id, product_id, quantity, price
FROM sales
SEMI JOIN shop_customers USING (customer_id)
SEMI JOIN shop_products USING (product_id)
ANTI JOIN shop_orders USING (order_id)
ANTI JOIN shop_order_items USING (item_id)
WHERE quantity > 0 AND total IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY request_id) = 1
