WITH lines AS (
    SELECT *, CAST(unit_price AS DECIMAL(20, 2)) * quantity AS value
    FROM shop_order_items
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
), sold AS (
    SELECT product_id, product_name, category_id, category_name, sum(value) AS revenue
    FROM lines GROUP BY ALL
)
SELECT *, if(revenue = max(revenue) OVER category, 'best', 'worst') AS standing
FROM sold
WINDOW category AS (PARTITION BY category_id)
QUALIFY revenue IN (max(revenue) OVER category, min(revenue) OVER category)
