WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
)
SELECT item_id, order_id, order_date, status, product_id, product_name, category_name, quantity,
       unit_price, CAST(value AS DECIMAL(20, 2)) AS subtotal
FROM lines JOIN shop_orders USING (order_id)
