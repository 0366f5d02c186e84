SELECT order_date, count(*) AS order_count,
       coalesce(sum(total) FILTER (status = 'delivered'), 0) AS confirmed_revenue,
       coalesce(sum(total) FILTER (status = 'cancelled'), 0) AS lost_revenue,
       count(*) FILTER (status = 'pending') AS pending_orders
FROM shop_orders
GROUP BY order_date
