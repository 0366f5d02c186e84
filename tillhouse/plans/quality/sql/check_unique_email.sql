SELECT customer_id, email, count(*) OVER same AS holders,
       min(customer_id) OVER same AS first_customer_id
FROM shop_customers
WINDOW same AS (PARTITION BY email)
QUALIFY holders > 1
