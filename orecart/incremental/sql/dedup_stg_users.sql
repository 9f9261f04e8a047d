-- Staged users with one row per id. Nulls sort last.
SELECT *, lower(email) AS clean_email, signup_date::DATE AS signup_day,
       if(user_id IS NULL, 1, count(*) OVER (PARTITION BY user_id)) AS source_rows
FROM shop_users
QUALIFY user_id IS NULL OR row_number() OVER (
    PARTITION BY user_id ORDER BY signup_date DESC, full_name DESC, email DESC
) = 1
