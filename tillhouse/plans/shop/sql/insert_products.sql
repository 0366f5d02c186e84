WITH given AS (
    SELECT request_id, product_id, product_name, category_id, price AS price_text,
           coalesce(stock, CASE WHEN list_contains(omitted_columns, 'stock') THEN '0' END)
               AS stock_text
    FROM insert_requests WHERE target_table = 'shop_products'
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(TRY_CAST(price_text AS DECIMAL(38, 2)) AS DECIMAL(10, 2))
           END AS price,
           CASE WHEN regexp_full_match(stock_text, '-?[0-9]+')
                THEN TRY_CAST(stock_text AS INTEGER)
           END AS stock
    FROM given
), checked AS (
    SELECT *,
           CASE WHEN product_id IS NULL OR product_name IS NULL OR category_id IS NULL
                     OR price_text IS NULL OR stock_text IS NULL THEN 'missing_value'
                WHEN price IS NULL OR stock IS NULL OR length(product_name) > 100 THEN 'bad_value'
                WHEN price <= 0 THEN 'bad_price'
                WHEN category_id NOT IN (SELECT category_id FROM shop_categories)
                    THEN 'unknown_category'
                WHEN product_id IN (SELECT product_id FROM shop_products) THEN 'duplicate_id'
           END AS fault
    FROM typed
), judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (PARTITION BY product_id, fault ORDER BY request_id) > 1
                    THEN 'duplicate_id'
                ELSE 'inserted' END AS outcome
    FROM checked
)
SELECT request_id, product_id, if(outcome = 'inserted', price, NULL) AS price,
       if(outcome = 'inserted', stock, NULL) AS stock, outcome
FROM judged
