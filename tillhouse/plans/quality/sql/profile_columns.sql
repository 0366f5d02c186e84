WITH cells AS (
    SELECT 'shop_categories' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_categories)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_customers', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_products', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_orders', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_order_items', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shop_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                          ELSE lower(data_type) END AS data_type,
           CASE WHEN column_name IN ('customer_name', 'email', 'product_name') THEN 100
                WHEN column_name IN ('city', 'category_name') THEN 50
                WHEN column_name = 'status' THEN 20
                WHEN column_name = 'state_code' THEN 2 END AS declared_length,
           column_name IN ('email', 'city', 'state_code', 'total') AS is_nullable,
           CASE column_name WHEN 'stock' THEN '0' WHEN 'status' THEN 'pending' END AS default_value
    FROM information_schema.columns
    WHERE table_name IN (
        'shop_categories', 'shop_customers', 'shop_products', 'shop_orders', 'shop_order_items'
    )
)
SELECT declared.*, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       CAST(max(length(value)) FILTER (data_type = 'string') AS INTEGER) AS longest
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
