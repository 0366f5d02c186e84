SELECT order_id, count(*) AS line_count,
       string_agg(product_name, ', ' ORDER BY item_id) AS product_names
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
GROUP BY order_id
