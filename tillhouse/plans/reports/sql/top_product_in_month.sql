WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
)
SELECT product_id, product_name, sum(value) AS revenue
FROM lines JOIN shop_orders USING (order_id)
WHERE status <> 'cancelled' AND strftime(order_date, '%Y-%m') = '2024-03'
GROUP BY ALL
ORDER BY revenue DESC, product_id
LIMIT 1
