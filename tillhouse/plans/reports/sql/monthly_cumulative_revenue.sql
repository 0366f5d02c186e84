SELECT CAST(month(order_date) AS INTEGER) AS order_month, sum(total) AS revenue,
       sum(revenue) OVER (ORDER BY order_month) AS cumulative_revenue
FROM shop_orders
WHERE status = 'delivered' AND year(order_date) = 2024
GROUP BY order_month
