WITH marked AS (
    SELECT *, status = 'pending' AND order_date <= DATE '2024-12-15' AS changed FROM shop_orders
)
SELECT * REPLACE (if(changed, 'cancelled', status) AS status) FROM marked
