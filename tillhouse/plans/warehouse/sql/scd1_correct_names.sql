WITH batch AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
), compared AS (
    SELECT d.*, b.customer_name AS new_name,
           is_active AND change_id IS NOT NULL
               AND d.customer_name IS DISTINCT FROM b.customer_name AS renamed
    FROM dim_customer AS d LEFT JOIN batch AS b USING (customer_id)
)
SELECT customer_key, customer_id, if(renamed, new_name, customer_name) AS customer_name, city,
       state_code, valid_from, valid_to, is_active, if(renamed, 'updated', 'unchanged') AS action
FROM compared
