-- Each date of both tables before and after deleted accounts are erased.
WITH erased AS (
    SELECT DISTINCT user_id, true AS gone FROM user_snapshots ANTI JOIN shop_users USING (user_id)
), stored AS (
    SELECT 'users' AS table_name, snapshot_date, user_id FROM user_snapshots
    UNION ALL
    SELECT 'orders', snapshot_date, user_id FROM order_snapshots
)
SELECT table_name, snapshot_date,
       count(*) AS rows_before,
       count(gone) AS rows_affected,
       count(*) FILTER (table_name = 'orders' OR gone IS NULL) AS rows_after,
       count(*) FILTER (user_id IS NULL OR table_name = 'orders' AND gone) AS null_user_rows,
       count(gone) > 0 AS rewritten
FROM stored LEFT JOIN erased USING (user_id)
GROUP BY ALL
