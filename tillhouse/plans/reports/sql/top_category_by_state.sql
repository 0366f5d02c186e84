SELECT state_code, category_name, sum(amount) AS revenue
FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)
WHERE date_key BETWEEN 20240401 AND 20240930 AND amount IS NOT NULL
GROUP BY state_code, category_name
QUALIFY revenue = max(revenue) OVER (PARTITION BY state_code)
