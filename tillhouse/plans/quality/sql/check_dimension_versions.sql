WITH history AS (
    SELECT 'customer' AS dimension, customer_id AS source_id, customer_key AS version_key,
           valid_from, valid_to, is_active
    FROM dim_customer
    UNION ALL
    SELECT 'product', product_id, product_key, valid_from, valid_to, is_active FROM dim_product
), paired AS (
    SELECT *, coalesce(valid_to < valid_from, false) AS is_empty,
           lead(valid_from) OVER (
               PARTITION BY dimension, source_id, is_empty ORDER BY valid_from, version_key
           ) AS next_from
    FROM history
)
SELECT dimension, source_id, count(*) AS versions, count(*) FILTER (is_active) AS active_versions,
       count(*) FILTER (is_active <> (valid_to IS NULL)) AS flag_conflicts,
       count(*) FILTER (is_empty) AS empty_ranges,
       count(next_from) FILTER (NOT is_empty AND (valid_to IS NULL OR valid_to >= next_from))
           AS overlap_count,
       count(*) FILTER (NOT is_empty AND next_from - valid_to >= 2) AS gap_count
FROM paired
GROUP BY dimension, source_id
HAVING active_versions <> 1 OR flag_conflicts + empty_ranges + overlap_count + gap_count > 0
