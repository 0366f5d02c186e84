WITH compared AS (
    SELECT *, count(*) OVER () AS n,
           CAST((CAST(price AS DECIMAL(20, 2)) * n - sum(price) OVER ()) * 100 AS HUGEINT) AS excess
    FROM shop_products
)
SELECT product_id, product_name, price,
       CAST(CAST((2 * excess + n) // (2 * n) AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS above_mean
FROM compared
WHERE excess > 0
