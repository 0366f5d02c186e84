WITH batch AS (
    SELECT * FROM product_changes WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT d.*
FROM dim_product AS d JOIN batch AS b USING (product_id)
WHERE is_active AND d.price IS DISTINCT FROM b.price
