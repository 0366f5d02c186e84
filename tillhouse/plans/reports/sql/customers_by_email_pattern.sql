SELECT customer_id, customer_name, email FROM shop_customers WHERE ends_with(email, '@mail.example')
