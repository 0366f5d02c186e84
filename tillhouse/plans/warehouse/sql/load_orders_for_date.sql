WITH calls (call_no, load_date) AS (
    VALUES (1, DATE '2024-01-05'), (2, DATE '2024-01-10'), (3, DATE '2024-01-05')
), staged AS (
    SELECT order_id, total, min(call_no) AS staged_by
    FROM shop_orders
    JOIN shop_customers USING (customer_id)
    JOIN calls ON order_date = load_date
    GROUP BY ALL
)
SELECT call_no, load_date, count(*) FILTER (staged_by = call_no) AS inserted_rows,
       count(order_id) AS staged_rows, coalesce(sum(total), 0) AS staged_total
FROM calls LEFT JOIN staged ON staged_by <= call_no
GROUP BY call_no, load_date
