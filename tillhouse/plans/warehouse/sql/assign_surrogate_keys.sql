SELECT item_id,
       (SELECT coalesce(max(sale_key), 0) FROM fact_sales)
           + row_number() OVER (ORDER BY item_id) AS sale_key
FROM shop_order_items
