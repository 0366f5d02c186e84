SELECT product_id, product_name, price,
       CASE WHEN price < 100 THEN 'basic' WHEN price < 500 THEN 'intermediate'
            WHEN price < 2000 THEN 'premium' ELSE 'ultra_premium' END AS price_band,
       rank() OVER dearest AS price_rank, dense_rank() OVER dearest AS dense_price_rank
FROM shop_products
WINDOW dearest AS (ORDER BY price DESC)
