-- A description of both gold models on the latest date that both tables have.
WITH latest AS (
    SELECT max(snapshot_date) AS snapshot_date
    FROM (SELECT snapshot_date FROM user_snapshots INTERSECT SELECT snapshot_date FROM order_snapshots)
), users AS (
    SELECT *, row_number() OVER () AS user_row FROM user_snapshots JOIN latest USING (snapshot_date)
), gold AS (
    SELECT 'dim_users' AS model, snapshot_date, count(order_id) AS orders,
           count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS revenue
    FROM users LEFT JOIN order_snapshots USING (snapshot_date, user_id)
    GROUP BY snapshot_date, user_row
    UNION ALL
    SELECT 'fct_daily_sales', snapshot_date, count(DISTINCT order_id),
           count(*) FILTER (upper(order_status) = 'COMPLETED'),
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)
    FROM order_snapshots JOIN latest USING (snapshot_date)
    GROUP BY snapshot_date, created_at::DATE
)
SELECT model, snapshot_date,
       'postgres_ecommerce_db/' || model || strftime(snapshot_date, '/year=%Y/month=%m/day=%d') AS folder,
       count(*) AS row_count,
       sum(orders)::BIGINT AS total_orders,
       sum(completed)::BIGINT AS completed_orders,
       sum(revenue)::DOUBLE AS revenue
FROM gold
GROUP BY ALL
