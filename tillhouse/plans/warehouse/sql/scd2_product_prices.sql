WITH batch AS (
    SELECT * FROM product_changes WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
), compared AS (
    SELECT d.*, is_active AND change_id IS NOT NULL AND d.price IS DISTINCT FROM b.price AS closes
    FROM dim_product AS d LEFT JOIN batch AS b USING (product_id)
), merged AS (
    SELECT product_key, product_id, product_name, category_name, price, valid_from,
           if(closes, DATE '2025-01-14', valid_to) AS valid_to,
           is_active AND NOT closes AS is_active
    FROM compared
    UNION ALL
    SELECT greatest((SELECT coalesce(max(product_key), 0) FROM dim_product),
                    (SELECT max(product_key) FROM fact_sales))
           + row_number() OVER (ORDER BY product_id),
           product_id, product_name, category_name, price, DATE '2025-01-15', NULL, true
    FROM batch
    WHERE product_id NOT IN (SELECT product_id FROM compared WHERE is_active AND NOT closes)
)
SELECT *, if(valid_to IS NULL, 'current', 'historical') AS version_label FROM merged
