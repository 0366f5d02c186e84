SELECT order_id, o.customer_id, order_date, total, customer_key, city, state_code
FROM shop_orders AS o
LEFT JOIN dim_customer AS d
    ON d.customer_id = o.customer_id AND valid_from <= order_date
   AND (valid_to IS NULL OR valid_to >= order_date)
WHERE status = 'delivered'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_key DESC) = 1
