WITH versions AS (
    SELECT 'customer' AS dimension, customer_key AS surrogate_key, customer_id AS source_id,
           valid_from, valid_to AS old_end, is_active AS was_active
    FROM dim_customer
    UNION ALL
    SELECT 'product', product_key, product_id, valid_from, valid_to, is_active FROM dim_product
), ordered AS (
    SELECT *, lead(valid_from) OVER (member ORDER BY valid_from, surrogate_key) AS next_start,
           bool_or(was_active) OVER member AS is_alive
    FROM versions
    WINDOW member AS (PARTITION BY dimension, source_id)
)
SELECT dimension, surrogate_key, source_id, valid_from,
       CASE WHEN next_start IS NOT NULL THEN next_start - 1 WHEN NOT is_alive THEN old_end END
           AS valid_to,
       next_start IS NULL AND is_alive AS is_active,
       valid_to IS DISTINCT FROM old_end OR is_active <> was_active AS changed
FROM ordered
