WITH shop AS (
    SELECT order_id, product_id, count(*) AS line_count, sum(quantity) AS quantity,
           sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity) AS amount,
           [CAST(strftime(order_date, '%Y%m%d') AS INTEGER)] AS days, [customer_id] AS customers
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
    WHERE status = 'delivered'
    GROUP BY ALL
), star AS (
    SELECT order_id, product_id, count(*) AS fact_count, sum(quantity) AS quantity,
           sum(amount) AS amount, list(DISTINCT date_key) AS days,
           list(DISTINCT customer_id) AS customers
    FROM fact_sales
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_customer USING (customer_key)
    GROUP BY ALL
), compared AS (
    SELECT order_id, product_id, coalesce(line_count, 0) AS lines, coalesce(fact_count, 0) AS facts,
           CAST(shop.quantity AS BIGINT) AS shop_quantity,
           CAST(star.quantity AS BIGINT) AS warehouse_quantity,
           shop.amount AS shop_amount, star.amount AS warehouse_amount,
           nullif(concat_ws(
               ',',
               if(coalesce(shop.quantity, 0) IS DISTINCT FROM star.quantity, 'quantity', NULL),
               if(coalesce(shop.amount, 0) IS DISTINCT FROM star.amount, 'amount', NULL),
               if(lines > 0 AND shop.days IS DISTINCT FROM star.days, 'day', NULL),
               if(lines > 0 AND shop.customers IS DISTINCT FROM star.customers, 'customer', NULL)
           ), '') AS edits
    FROM shop FULL JOIN star USING (order_id, product_id)
)
SELECT * EXCLUDE (edits),
       CASE WHEN facts = 0 THEN 'not_loaded'
            WHEN facts > lines AND edits IS NULL THEN 'offset'
            WHEN lines = 0 THEN 'not_in_shop'
            WHEN facts > lines THEN 'extra_facts'
            ELSE 'differs' END AS finding,
       CASE WHEN lines > 0 AND facts > 0
            THEN concat_ws(',', if(lines <> facts, 'rows', NULL), edits) END AS differences
FROM compared
WHERE lines <> facts OR edits IS NOT NULL
