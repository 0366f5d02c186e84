WITH placed AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM shop_orders WHERE status <> 'cancelled'
)
SELECT strftime(first_date, '%Y-%m') AS cohort_month,
       strftime(order_date, '%Y-%m') AS activity_month,
       count(DISTINCT customer_id) AS active_customers, sum(total) AS revenue
FROM placed
GROUP BY ALL
