WITH batch AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
), compared AS (
    SELECT *, is_active AND customer_id IN (SELECT customer_id FROM batch) AS closes
    FROM dim_customer
)
SELECT customer_key, customer_id, customer_name, city, state_code, valid_from,
       if(closes, DATE '2025-01-14', valid_to) AS valid_to, is_active AND NOT closes AS is_active,
       if(closes, 'closed', 'unchanged') AS action
FROM compared
UNION ALL
SELECT greatest((SELECT coalesce(max(customer_key), 0) FROM dim_customer),
                (SELECT max(customer_key) FROM fact_sales))
           + row_number() OVER (ORDER BY customer_id),
       customer_id, customer_name, city, state_code, DATE '2025-01-15', NULL, true, 'opened'
FROM batch
