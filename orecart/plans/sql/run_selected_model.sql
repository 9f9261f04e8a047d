-- The four models after only stg_orders and dim_users were built anew from today's orders.
WITH run AS (
    SELECT max(snapshot_date) AS snapshot_date
    FROM (SELECT snapshot_date FROM user_snapshots INTERSECT SELECT snapshot_date FROM order_snapshots)
    HAVING count(*) > 0
), users AS (
    FROM user_snapshots NATURAL JOIN run
), orders AS (
    SELECT *, if(upper(order_status) = 'COMPLETED', order_amount, NULL) AS earned,
           count(*) OVER (PARTITION BY order_id) AS copies
    FROM shop_orders LEFT JOIN (SELECT user_id, count(*) AS user_rows FROM users GROUP BY ALL) USING (user_id)
), models AS (
    SELECT 'stg_orders' AS model, count(*) AS row_count, coalesce(sum(earned), 0)::DOUBLE AS revenue,
           count(*) - count(order_id) + count(DISTINCT order_id) FILTER (copies > 1)
           + count(*) FILTER (upper(order_status) NOT IN ('COMPLETED', 'CANCELLED', 'PENDING'))
           + count(user_id) FILTER (user_rows IS NULL) AS failures
    FROM orders
    UNION ALL
    SELECT 'stg_users', count(*), NULL, NULL FROM users
    UNION ALL
    SELECT 'dim_users', count(*), (SELECT coalesce(sum(earned::DECIMAL(28, 2) * user_rows::INTEGER), 0) FROM orders), 0
    FROM users
    UNION ALL
    SELECT 'fct_daily_sales', count(DISTINCT [created_at::DATE]),
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0), NULL
    FROM order_snapshots NATURAL JOIN run
)
SELECT model, snapshot_date, row_count, revenue, failures FROM models, run
