WITH batch AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
), compared AS (
    SELECT d.*, b.city AS new_city, b.state_code AS new_state,
           is_active AND change_id IS NOT NULL
               AND (d.city, d.state_code) IS DISTINCT FROM (b.city, b.state_code) AS moved
    FROM dim_customer AS d LEFT JOIN batch AS b USING (customer_id)
)
SELECT customer_key, customer_id, customer_name, if(moved, new_city, city) AS city,
       if(moved, new_state, state_code) AS state_code, valid_from, valid_to, is_active,
       if(moved, 'updated', 'unchanged') AS action
FROM compared
UNION ALL
SELECT greatest((SELECT coalesce(max(customer_key), 0) FROM dim_customer),
                (SELECT max(customer_key) FROM fact_sales))
           + row_number() OVER (ORDER BY customer_id),
       customer_id, customer_name, city, state_code, DATE '2025-01-15', NULL, true, 'inserted'
FROM batch
WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE is_active)
