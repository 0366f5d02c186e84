SELECT product_id, product_name, price, stock,
       CAST(CAST(price AS DECIMAL(20, 2)) * stock AS DECIMAL(20, 2)) AS stock_value,
       CASE WHEN stock < 5 THEN 'critical' WHEN stock < 20 THEN 'low' ELSE 'normal' END
           AS stock_level,
       if(stock = 0, 'out_of_stock', 'available') AS availability
FROM shop_products
