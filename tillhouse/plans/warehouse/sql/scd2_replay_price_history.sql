WITH daily AS (
    SELECT *, CAST(changed_at AS DATE) AS valid_from
    FROM product_changes WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, valid_from ORDER BY changed_at DESC, change_id DESC
    ) = 1
), openings AS (
    SELECT * FROM daily
    WINDOW days AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY row_number() OVER days = 1 OR price IS DISTINCT FROM lag(price) OVER days
)
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS valid_to,
       product_name, category_name, price, valid_to IS NULL AS is_active
FROM openings
