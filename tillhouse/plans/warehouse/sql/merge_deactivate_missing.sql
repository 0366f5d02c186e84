WITH compared AS (
    SELECT d.*, s.city AS new_city, s.state_code AS new_state,
           CASE WHEN NOT is_active THEN 'unchanged'
                WHEN s.customer_id IS NULL THEN 'deactivated'
                WHEN (d.city, d.state_code) IS DISTINCT FROM (s.city, s.state_code) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM dim_customer AS d LEFT JOIN shop_customers AS s USING (customer_id)
)
SELECT customer_key, customer_id, customer_name, if(action = 'updated', new_city, city) AS city,
       if(action = 'updated', new_state, state_code) AS state_code, valid_from, valid_to,
       is_active AND action <> 'deactivated' AS is_active, action
FROM compared
UNION ALL
SELECT greatest((SELECT coalesce(max(customer_key), 0) FROM dim_customer),
                (SELECT max(customer_key) FROM fact_sales))
           + row_number() OVER (ORDER BY customer_id),
       customer_id, customer_name, city, state_code, DATE '2025-01-15', NULL, true, 'inserted'
FROM shop_customers
WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE is_active)
