SELECT product_id, product_name, price,
       CAST(round(price * 0.90, 2) AS DECIMAL(10, 2)) AS price_10_off,
       CAST(round(price * 0.85, 2) AS DECIMAL(10, 2)) AS price_15_off,
       CAST(round(price * 0.80, 2) AS DECIMAL(10, 2)) AS price_20_off
FROM shop_products
WHERE price > 100
