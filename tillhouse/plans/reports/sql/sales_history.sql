WITH calendar AS (
    SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, CAST(day AS DATE) AS sale_date
    FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS days (day)
)
SELECT sale_key, order_id, customer_id, customer_name, city, valid_from, sale_date, amount
FROM fact_sales JOIN dim_customer USING (customer_key) JOIN calendar USING (date_key)
