WITH placed AS (
    SELECT order_id, customer_id, customer_name, count(*) OVER buyer AS customer_orders,
           sum(total) OVER buyer AS customer_spend
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WINDOW buyer AS (PARTITION BY customer_id)
)
SELECT placed.*, count(DISTINCT product_id) AS distinct_products,
       CAST(sum(quantity) AS BIGINT) AS units,
       sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity) AS line_value
FROM placed JOIN shop_order_items USING (order_id)
GROUP BY ALL
