WITH days AS (
    SELECT CAST(unnest(generate_series(
        make_date(year(min(order_date)), 1, 1), make_date(year(max(order_date)), 12, 31),
        INTERVAL 1 DAY
    )) AS DATE) AS calendar_date
    FROM shop_orders
)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       CAST(year(calendar_date) AS INTEGER) AS year_no,
       CAST(month(calendar_date) AS INTEGER) AS month_no,
       CAST(day(calendar_date) AS INTEGER) AS day_no,
       CAST(quarter(calendar_date) AS INTEGER) AS quarter_no,
       monthname(calendar_date) AS month_name, dayname(calendar_date) AS weekday_name
FROM days
