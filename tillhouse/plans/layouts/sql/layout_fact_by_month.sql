SELECT date_key // 100 AS month_key, count(*) AS facts, sum(amount) AS amount
FROM fact_sales
GROUP BY month_key
