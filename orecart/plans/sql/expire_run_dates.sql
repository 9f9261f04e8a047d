-- Every stored date of the six tables, and whether its layer's retention removes it as of 2026-08-30.
WITH users AS (
    SELECT snapshot_date, count(*) AS user_rows FROM user_snapshots GROUP BY ALL
), orders AS (
    SELECT snapshot_date, count(*) AS order_rows, count(DISTINCT [created_at::DATE]) AS order_dates
    FROM order_snapshots
    GROUP BY ALL
), stored AS (
    SELECT 'bronze' AS layer, 'users' AS table_name, snapshot_date, false AS expired, user_rows AS rows_before FROM users
    UNION ALL
    SELECT 'bronze', 'orders', snapshot_date, false, order_rows FROM orders
    UNION ALL
    SELECT layer, table_name, snapshot_date,
           DATE '2026-08-30' - snapshot_date > kept_days AND snapshot_date < max(snapshot_date) OVER (), size
    FROM users JOIN orders USING (snapshot_date), LATERAL (VALUES
        ('silver', 'stg_users', 7, user_rows), ('silver', 'stg_orders', 7, order_rows),
        ('gold', 'dim_users', 30, user_rows), ('gold', 'fct_daily_sales', 30, order_dates)
    ) models(layer, table_name, kept_days, size)
)
SELECT *, if(expired, 0, rows_before) AS rows_after FROM stored
