SELECT *,
       CASE WHEN email IS NULL THEN 'missing'
            WHEN ends_with(email, '@mail.example') THEN 'main_provider'
            ELSE 'other' END AS email_kind
FROM shop_customers
WHERE state_code IN ('SP', 'MG') AND year(signup_date) = 2023
