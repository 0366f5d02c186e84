WITH labelled AS (
    SELECT customer_id, total, strftime(order_date, '%Y-%m') AS activity_month, state_code,
           CASE status WHEN 'delivered' THEN 'confirmed' WHEN 'cancelled' THEN 'lost'
                       WHEN 'returned' THEN 'refunded' ELSE 'in_progress' END AS revenue_class
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
)
SELECT CAST(grouping(activity_month, state_code, revenue_class) AS INTEGER) AS subtotal_level,
       activity_month, state_code, revenue_class, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(total), 0) AS revenue
FROM labelled
GROUP BY CUBE (activity_month, state_code, revenue_class)
HAVING order_count > 0
