-- The newest version of each user, staged.
SELECT user_id, full_name, email, signup_date, lower(email) AS clean_email, signup_date::DATE AS signup_day,
       snapshot_date
FROM user_increments
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY snapshot_date DESC, signup_date DESC, full_name DESC, email DESC
        ) = 1
