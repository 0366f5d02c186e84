WITH batch AS (
    SELECT * FROM customer_changes WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT customer_id, c.customer_name, email, if(change_id IS NULL, c.city, b.city) AS city,
       if(change_id IS NULL, c.state_code, b.state_code) AS state_code, signup_date,
       change_id IS NOT NULL
           AND (c.city, c.state_code) IS DISTINCT FROM (b.city, b.state_code) AS changed
FROM shop_customers AS c LEFT JOIN batch AS b USING (customer_id)
