-- Leaves out rule_text, which is wording.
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
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS holders FROM cells
), declared (table_name, column_names, rule_kind, parent_table) AS (
    VALUES ('shop_categories', ['category_id'], 'primary_key', NULL),
           ('shop_categories', ['category_name'], 'not_null', NULL),
           ('shop_customers', ['customer_id'], 'primary_key', NULL),
           ('shop_customers', ['customer_name', 'signup_date'], 'not_null', NULL),
           ('shop_customers', ['email'], 'unique', NULL),
           ('shop_customers', ['state_code'], 'check', NULL),
           ('shop_products', ['product_id'], 'primary_key', NULL),
           ('shop_products', ['product_name', 'category_id', 'price', 'stock'], 'not_null', NULL),
           ('shop_products', ['category_id'], 'foreign_key', 'shop_categories'),
           ('shop_products', ['price', 'stock'], 'check', NULL),
           ('shop_orders', ['order_id'], 'primary_key', NULL),
           ('shop_orders', ['customer_id', 'order_date', 'status'], 'not_null', NULL),
           ('shop_orders', ['customer_id'], 'foreign_key', 'shop_customers'),
           ('shop_orders', ['status', 'total'], 'check', NULL),
           ('shop_order_items', ['item_id'], 'primary_key', NULL),
           ('shop_order_items', ['order_id', 'product_id'], 'not_null', NULL),
           ('shop_order_items', ['quantity', 'unit_price'], 'not_null', NULL),
           ('shop_order_items', ['order_id'], 'foreign_key', 'shop_orders'),
           ('shop_order_items', ['product_id'], 'foreign_key', 'shop_products'),
           ('shop_order_items', ['quantity'], 'check', NULL)
), rules AS (
    SELECT table_name, unnest(column_names) AS column_name, rule_kind, parent_table FROM declared
), judged AS (
    SELECT rules.*, c.holders IS NOT NULL AND CASE
        WHEN rule_kind = 'primary_key' THEN c.value IS NULL OR c.holders > 1
        WHEN rule_kind = 'unique' THEN c.holders > 1
        WHEN rule_kind = 'not_null' THEN c.value IS NULL
        WHEN rule_kind = 'foreign_key' THEN c.value IS NOT NULL AND parent.value IS NULL
        WHEN c.column_name IN ('price', 'quantity') THEN TRY_CAST(c.value AS DOUBLE) <= 0
        WHEN c.column_name IN ('stock', 'total') THEN TRY_CAST(c.value AS DOUBLE) < 0
        WHEN c.column_name = 'status'
            THEN c.value NOT IN ('pending', 'approved', 'shipped', 'delivered', 'cancelled')
        ELSE NOT list_contains(string_split(
            'AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' '
        ), c.value)
    END AS offends
    FROM rules
    LEFT JOIN counted AS c USING (table_name, column_name)
    LEFT JOIN cells AS parent
        ON parent.table_name = parent_table AND parent.column_name = c.column_name
       AND parent.value = c.value
)
SELECT table_name, column_name, rule_kind, parent_table, count(*) FILTER (offends) AS violations,
       count(*) FILTER (offends) = 0 AS holds
FROM judged
GROUP BY ALL
