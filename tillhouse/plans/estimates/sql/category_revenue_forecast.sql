WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
), monthly AS (
    SELECT category_id, month(order_date) AS month_no, sum(value) AS revenue
    FROM lines JOIN shop_orders USING (order_id)
    WHERE status = 'delivered' AND year(order_date) = 2024
    GROUP BY ALL
), months AS (
    SELECT DISTINCT category_id, unnest(range(1, 13)) AS month_no FROM monthly
)
SELECT category_id, sum(revenue) AS year_revenue,
       regr_slope(coalesce(revenue, 0), month_no) AS monthly_trend,
       regr_intercept(coalesce(revenue, 0), month_no) + 13 * monthly_trend AS forecast_revenue
FROM months LEFT JOIN monthly USING (category_id, month_no)
GROUP BY category_id
