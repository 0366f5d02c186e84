SELECT order_id, status, total, order_date
FROM shop_orders
WHERE status IN ('pending', 'approved') AND total > 200 AND order_date >= DATE '2024-03-01'
