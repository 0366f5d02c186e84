WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
), shop AS (
    SELECT category_name, sum(value) AS shop_revenue
    FROM lines JOIN shop_orders USING (order_id)
    WHERE status = 'delivered' AND strftime(order_date, '%Y-%m') = '2024-01'
    GROUP BY category_name
), warehouse AS (
    SELECT category_name, sum(amount) AS warehouse_revenue
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE date_key BETWEEN 20240101 AND 20240131
    GROUP BY category_name
)
SELECT category_name, shop_revenue, warehouse_revenue,
       coalesce(shop_revenue, 0) - coalesce(warehouse_revenue, 0) AS difference,
       shop_revenue IS NOT DISTINCT FROM warehouse_revenue AS agrees
FROM shop FULL JOIN warehouse USING (category_name)
