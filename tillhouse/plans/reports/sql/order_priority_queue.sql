SELECT order_id, status, total,
       CASE status WHEN 'shipped' THEN 'urgent' WHEN 'approved' THEN 'process'
                   WHEN 'pending' THEN 'wait' ELSE 'closed' END AS priority,
       CASE status WHEN 'delivered' THEN 'confirmed' WHEN 'cancelled' THEN 'lost'
                   ELSE 'in_progress' END AS revenue_class,
       if(total >= 1000, 'high_value', 'normal') AS value_segment,
       row_number() OVER (ORDER BY priority, total DESC NULLS LAST, order_id) AS queue_no
FROM shop_orders
