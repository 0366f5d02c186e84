SELECT product_id, product_name, price,
       CASE WHEN price < 50 THEN 'economy' WHEN price < 200 THEN 'basic'
            WHEN price < 1000 THEN 'intermediate' WHEN price < 3000 THEN 'premium'
            ELSE 'ultra_premium' END AS price_band,
       if(stock = 0, 'out_of_stock', 'available') AS availability
FROM shop_products
