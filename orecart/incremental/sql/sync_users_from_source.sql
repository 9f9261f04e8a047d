-- The users after a full extract was merged in, and what it did to each.
WITH stored AS (
    SELECT * EXCLUDE (snapshot_date) FROM user_increments WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
                PARTITION BY user_id ORDER BY snapshot_date DESC, signup_date DESC, full_name DESC, email DESC
            ) = 1
), extracted AS (
    SELECT * FROM shop_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signup_date DESC, full_name DESC, email DESC) = 1
)
SELECT b.*,
       CASE WHEN a.user_id IS NULL THEN 'inserted'
            WHEN (a.full_name, a.email, a.signup_date) IS DISTINCT FROM (b.full_name, b.email, b.signup_date)
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM extracted b LEFT JOIN stored a ON a.user_id = b.user_id
UNION ALL
SELECT *, 'deleted' FROM stored ANTI JOIN extracted USING (user_id)
