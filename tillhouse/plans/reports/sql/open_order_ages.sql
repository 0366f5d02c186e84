SELECT order_id, status, order_date, total,
       CAST(DATE '2025-01-15' - order_date AS INTEGER) AS age_days
FROM shop_orders
WHERE status NOT IN ('delivered', 'cancelled')
