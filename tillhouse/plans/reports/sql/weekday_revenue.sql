WITH dated AS (
    SELECT *, try_strptime(lpad(CAST(date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS day FROM fact_sales
)
SELECT CAST(year(day) AS INTEGER) AS year_no, CAST(quarter(day) AS INTEGER) AS quarter_no,
       dayname(day) AS weekday_name, sum(amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM dated
GROUP BY ALL
