SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) FILTER (status = 'delivered') AS delivered_orders,
       coalesce(sum(total) FILTER (status = 'delivered'), 0) AS confirmed_revenue,
       coalesce(sum(total) FILTER (status = 'cancelled'), 0) AS lost_revenue,
       count(*) FILTER (status = 'pending') AS pending_orders
FROM shop_orders
GROUP BY ALL
