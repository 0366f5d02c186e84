SELECT * EXCLUDE (category_id) FROM shop_products WHERE price > 100 AND stock < 50
