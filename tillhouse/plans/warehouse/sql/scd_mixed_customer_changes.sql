WITH batch AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
), compared AS (
    SELECT d.*, b.customer_name AS new_name,
           CASE WHEN NOT is_active OR change_id IS NULL THEN 'unchanged'
                WHEN (d.city, d.state_code) IS DISTINCT FROM (b.city, b.state_code) THEN 'closed'
                WHEN d.customer_name IS DISTINCT FROM b.customer_name THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM dim_customer AS d LEFT JOIN batch AS b USING (customer_id)
)
SELECT customer_key, customer_id, if(action = 'updated', new_name, customer_name) AS customer_name,
       city, state_code, valid_from, if(action = 'closed', DATE '2025-01-14', valid_to) AS valid_to,
       is_active AND action <> 'closed' AS is_active, action
FROM compared
UNION ALL
SELECT greatest((SELECT coalesce(max(customer_key), 0) FROM dim_customer),
                (SELECT max(customer_key) FROM fact_sales))
           + row_number() OVER (ORDER BY customer_id),
       customer_id, customer_name, city, state_code, DATE '2025-01-15', NULL, true, 'opened'
FROM batch
WHERE customer_id NOT IN (SELECT customer_id FROM compared WHERE is_active AND action <> 'closed')
