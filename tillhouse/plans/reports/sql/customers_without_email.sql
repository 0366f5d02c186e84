SELECT * EXCLUDE (email) FROM shop_customers WHERE email IS NULL
