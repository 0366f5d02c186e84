SELECT order_id, customer_name, order_date, item_id, product_name, category_name, quantity,
       unit_price, CAST(CAST(unit_price AS DECIMAL(20, 2)) * quantity AS DECIMAL(20, 2)) AS subtotal
FROM shop_order_items
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
JOIN shop_products USING (product_id)
JOIN shop_categories USING (category_id)
