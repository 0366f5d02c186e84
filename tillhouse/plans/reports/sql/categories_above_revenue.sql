WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
)
SELECT category_id, category_name, sum(value) AS revenue
FROM lines JOIN shop_orders USING (order_id)
WHERE status = 'delivered'
GROUP BY ALL
HAVING revenue > 500
