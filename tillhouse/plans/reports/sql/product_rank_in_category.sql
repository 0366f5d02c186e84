WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
)
SELECT product_id, product_name, category_id, category_name, sum(value) AS revenue,
       rank() OVER (PARTITION BY category_id ORDER BY sum(value) DESC) AS revenue_rank
FROM lines
GROUP BY product_id, product_name, category_id, category_name
