SELECT order_id, total,
       CASE WHEN total < 100 THEN 'low' WHEN total < 500 THEN 'medium'
            WHEN total < 2000 THEN 'high' ELSE 'premium' END AS ticket_band,
       CAST(round(total * 0.95, 2) AS DECIMAL(10, 2)) AS total_5_off
FROM shop_orders
WHERE status = 'delivered'
