SELECT order_id, customer_id, order_date, status, total FROM shop_orders
