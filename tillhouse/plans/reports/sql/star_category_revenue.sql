SELECT category_name, sum(amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS line_count
FROM fact_sales JOIN dim_product USING (product_key)
WHERE date_key BETWEEN 20240101 AND 20240131
GROUP BY category_name
