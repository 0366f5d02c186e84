WITH booked AS (
    SELECT order_id, customer_key, product_key, date_key, product_id, min(sale_key) AS first_key,
           coalesce(sum(quantity), 0) AS booked_quantity, coalesce(sum(amount), 0) AS booked_amount
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT order_id, product_id, sum(quantity) AS sold_quantity,
           sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity) AS sold_amount
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'delivered'
    GROUP BY ALL
), compared AS (
    SELECT *, first_key = min(first_key) OVER (PARTITION BY order_id, product_id)
                  AND sold_quantity IS NOT NULL AS is_due
    FROM booked LEFT JOIN sold USING (order_id, product_id)
), owed AS (
    SELECT order_id, customer_key, product_key, date_key, product_id,
           CAST(if(is_due, sold_quantity, 0) - booked_quantity AS BIGINT) AS quantity,
           if(is_due, sold_amount, 0) - booked_amount AS amount,
           quantity BETWEEN -2147483648 AND 2147483647 AND abs(amount) < 100000000 AS posted
    FROM compared
)
SELECT *,
       CASE WHEN posted THEN (SELECT max(sale_key) FROM fact_sales) + row_number() OVER (
           PARTITION BY posted ORDER BY date_key, product_key, customer_key, order_id
       ) END AS sale_key
FROM owed
WHERE quantity <> 0 OR amount <> 0
