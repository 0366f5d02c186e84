WITH void AS (
    SELECT order_id, true AS is_void FROM shop_orders WHERE status = 'cancelled' OR total = 0
)
SELECT 'shop_orders' AS table_name, count(*) AS rows_before, count(is_void) AS rows_deleted,
       count(*) FILTER (is_void IS NULL) AS rows_after,
       coalesce(sum(total) FILTER (is_void IS NULL), 0) AS value_after
FROM shop_orders LEFT JOIN void USING (order_id)
UNION ALL
SELECT 'shop_order_items', count(*), count(is_void), count(*) FILTER (is_void IS NULL),
       coalesce(sum(CAST(unit_price AS DECIMAL(20, 2)) * quantity) FILTER (is_void IS NULL), 0)
FROM shop_order_items LEFT JOIN void USING (order_id)
