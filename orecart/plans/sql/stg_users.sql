-- Staged users.
SELECT *, lower(email) AS clean_email, signup_date::DATE AS signup_day
FROM shop_users
