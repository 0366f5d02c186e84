WITH staged AS (
    SELECT item_id, order_id, customer_id, customer_name, city, state_code, product_id,
           product_name, category_name, price AS list_price, order_date, quantity,
           CAST(CAST(unit_price AS DECIMAL(20, 2)) * quantity AS DECIMAL(20, 2)) AS amount
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
    WHERE status = 'delivered'
), held AS (
    SELECT DISTINCT order_id, product_id FROM fact_sales JOIN dim_product USING (product_key)
), appended AS (
    SELECT * FROM staged ANTI JOIN held USING (order_id, product_id)
    WHERE year(order_date) = 2024 AND abs(amount) < 100000000
), batch AS (
    SELECT * FROM product_changes WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
), standing AS (
    SELECT product_key, product_id, d.price,
           is_active AND (change_id IS NULL OR d.price IS NOT DISTINCT FROM batch.price) AS active
    FROM dim_product AS d LEFT JOIN batch USING (product_id)
), repriced AS (
    SELECT * FROM standing
    UNION ALL
    SELECT NULL, product_id, price, true FROM batch
    WHERE product_id NOT IN (SELECT product_id FROM standing WHERE active)
), versions AS (
    SELECT * FROM repriced
    UNION ALL
    SELECT DISTINCT NULL, product_id, list_price, true FROM staged
    WHERE product_id NOT IN (SELECT product_id FROM repriced WHERE active)
), members AS (
    SELECT product_id, count(*) AS versions,
           first(price ORDER BY product_key DESC) FILTER (active) AS current_price
    FROM versions GROUP BY product_id
), all_facts AS (
    SELECT product_id, false AS is_new, amount FROM fact_sales JOIN dim_product USING (product_key)
    UNION ALL
    SELECT product_id, true, amount FROM appended
)
SELECT product_id, versions, current_price, count(is_new) AS facts,
       count(*) FILTER (is_new) AS new_facts, coalesce(sum(amount), 0) AS amount
FROM members LEFT JOIN all_facts USING (product_id)
GROUP BY ALL
