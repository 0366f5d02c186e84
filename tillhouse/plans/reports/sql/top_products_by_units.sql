WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
)
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, product_id) AS INTEGER) AS place,
       product_id, product_name, category_name, CAST(sum(quantity) AS BIGINT) AS units
FROM lines
GROUP BY product_id, product_name, category_name
QUALIFY place <= 3
