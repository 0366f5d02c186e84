WITH batch AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT customer_id, customer_name, city, state_code, change_id, changed_at FROM batch
UNION ALL
SELECT customer_id, customer_name, city, state_code, NULL, NULL
FROM shop_customers ANTI JOIN batch USING (customer_id)
