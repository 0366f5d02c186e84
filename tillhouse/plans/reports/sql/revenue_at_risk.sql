WITH split AS (
    SELECT customer_id, customer_name,
           coalesce(sum(total) FILTER (status = 'delivered'), 0) AS confirmed_revenue,
           coalesce(sum(total) FILTER (status <> 'delivered'), 0) AS at_risk_revenue
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE status <> 'cancelled'
    GROUP BY ALL
), cents AS (
    SELECT *, CAST(confirmed_revenue * 100 AS HUGEINT) AS part,
           nullif(CAST((confirmed_revenue + at_risk_revenue) * 100 AS HUGEINT), 0) AS whole
    FROM split
), shares AS (
    SELECT *,
           sign(part) * sign(whole)
               * ((2000 * abs(part) + abs(whole)) // (2 * abs(whole))) AS tenths
    FROM cents
)
SELECT customer_id, customer_name, confirmed_revenue, at_risk_revenue,
       CAST(CAST(tenths AS DECIMAL(30, 0)) * 0.1 AS DECIMAL(24, 1)) AS confirmed_pct
FROM shares
