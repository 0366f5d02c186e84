SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS order_count, sum(total) AS revenue
FROM shop_orders
WHERE status = 'delivered'
GROUP BY ALL
