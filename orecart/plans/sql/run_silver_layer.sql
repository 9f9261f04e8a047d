-- A description of both staging models on the latest date that both tables have.
WITH latest AS (
    SELECT max(snapshot_date) AS snapshot_date
    FROM (SELECT snapshot_date FROM user_snapshots INTERSECT SELECT snapshot_date FROM order_snapshots)
), staged AS (
    SELECT 'stg_orders' AS model, snapshot_date, order_id AS id, upper(order_status) <> order_status AS recased,
           created_at::DATE AS dated
    FROM order_snapshots JOIN latest USING (snapshot_date)
    UNION ALL
    SELECT 'stg_users', snapshot_date, user_id, lower(email) <> email, signup_date::DATE
    FROM user_snapshots JOIN latest USING (snapshot_date)
)
SELECT model, snapshot_date,
       'postgres_ecommerce_db/' || model || strftime(snapshot_date, '/year=%Y/month=%m/day=%d') AS folder,
       count(*) AS row_count,
       count(*) FILTER (recased) AS recased_rows,
       min(dated) AS first_day,
       max(dated) AS last_day,
       count(*) - count(id) AS null_keys,
       count(DISTINCT id) FILTER (copies > 1) AS repeated_keys
FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS copies FROM staged)
GROUP BY ALL
