WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
), cents AS (
    SELECT *, CAST(value * 100 AS HUGEINT) AS part,
           nullif(CAST(sum(value) OVER (PARTITION BY order_id) * 100 AS HUGEINT), 0) AS whole
    FROM lines
), shares AS (
    SELECT *,
           sign(part) * sign(whole)
               * ((2000 * abs(part) + abs(whole)) // (2 * abs(whole))) AS tenths
    FROM cents
)
SELECT order_id, customer_name, order_date, item_id, product_name, category_name, quantity,
       unit_price, CAST(value AS DECIMAL(20, 2)) AS subtotal,
       CAST(CAST(tenths AS DECIMAL(30, 0)) * 0.1 AS DECIMAL(24, 1)) AS share_pct
FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN shares USING (order_id)
