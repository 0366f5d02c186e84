WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
)
SELECT category_id, category_name, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS units, sum(value) AS revenue,
       CAST(sum(unit_price) AS DOUBLE) / count(*) AS mean_unit_price
FROM lines JOIN shop_orders USING (order_id)
WHERE status <> 'cancelled'
GROUP BY ALL
