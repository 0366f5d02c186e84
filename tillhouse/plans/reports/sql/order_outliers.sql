WITH cents AS (
    SELECT *, CAST(total * 100 AS HUGEINT) AS x FROM shop_orders WHERE status <> 'cancelled'
), sums AS (
    SELECT *, nullif(count(x) OVER buyer, 0) AS n, sum(x) OVER buyer AS s,
           n * sum(x * x) OVER buyer - s * s AS scatter
    FROM cents
    WINDOW buyer AS (PARTITION BY customer_id)
    QUALIFY count(*) OVER buyer >= 2
), described AS (
    SELECT *, CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS BIGINT) AS mean_cents,
           CAST(floor(sqrt(scatter / nullif(n * (n - 1), 0)) + 0.5) AS BIGINT) AS stddev_cents
    FROM sums
)
SELECT order_id, customer_id, customer_name, total,
       CAST(mean_cents * 0.01 AS DECIMAL(10, 2)) AS customer_mean,
       CAST(stddev_cents * 0.01 AS DECIMAL(12, 2)) AS customer_stddev,
       coalesce((n * x - s) * (n * x - s) * (n - 1) > 4 * n * scatter, false) AS suspicious
FROM described JOIN shop_customers USING (customer_id)
