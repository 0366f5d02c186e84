SELECT count(*) AS product_count, min(price) AS lowest_price,
       CAST(sum(price) AS DOUBLE) / count(price) AS mean_price, max(price) AS highest_price,
       CAST(sum(stock) AS BIGINT) AS units_in_stock,
       sum(CAST(price AS DECIMAL(20, 2)) * stock) AS stock_value
FROM shop_products
