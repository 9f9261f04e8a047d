-- The differences between each snapshot of the users and the one before it.
WITH pairs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM user_snapshots)
), later AS (
    SELECT snapshot_date, user_id, full_name, email, signup_date FROM user_snapshots WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
                PARTITION BY snapshot_date, user_id ORDER BY signup_date DESC, full_name DESC, email DESC
            ) = 1
), earlier AS (
    SELECT pairs.snapshot_date, user_id, full_name, email, signup_date
    FROM later JOIN pairs ON later.snapshot_date = previous_date
)
SELECT b.*, 'update' AS change_type,
       concat_ws(
           ',',
           if(a.full_name IS DISTINCT FROM b.full_name, 'full_name', NULL),
           if(a.email IS DISTINCT FROM b.email, 'email', NULL),
           if(a.signup_date IS DISTINCT FROM b.signup_date, 'signup_date', NULL)
       ) AS changed_columns
FROM later b JOIN earlier a USING (snapshot_date, user_id)
WHERE changed_columns <> ''
UNION ALL
SELECT *, 'insert', NULL FROM later ANTI JOIN earlier USING (snapshot_date, user_id)
UNION ALL
SELECT *, 'delete', NULL FROM earlier ANTI JOIN later USING (snapshot_date, user_id)
