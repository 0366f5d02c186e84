SELECT order_id, order_date, total, sum(total) OVER so_far AS cumulative_revenue,
       CAST(sum(total) OVER recent AS DOUBLE) / count(total) OVER recent AS moving_mean
FROM shop_orders
WHERE status = 'delivered'
WINDOW so_far AS (ORDER BY order_date, order_id),
       recent AS (ORDER BY order_date, order_id ROWS 2 PRECEDING)
