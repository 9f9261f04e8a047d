-- Control totals of all six tables of a day.
WITH orders AS (
    SELECT count(*) AS row_count, count(DISTINCT [created_at::DATE]) AS dates,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)::DOUBLE AS revenue
    FROM shop_orders
), users AS (
    SELECT count(*) AS row_count FROM shop_users
), spent AS (
    SELECT coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)::DOUBLE AS revenue
    FROM shop_orders JOIN shop_users USING (user_id)
), totals AS (
    SELECT 'bronze' AS layer, 'orders' AS table_name, row_count, revenue FROM orders
    UNION ALL SELECT 'bronze', 'users', row_count, NULL FROM users
    UNION ALL SELECT 'silver', 'stg_orders', row_count, revenue FROM orders
    UNION ALL SELECT 'silver', 'stg_users', row_count, NULL FROM users
    UNION ALL SELECT 'gold', 'fct_daily_sales', dates, revenue FROM orders
    UNION ALL SELECT 'gold', 'dim_users', row_count, (SELECT revenue FROM spent) FROM users
)
SELECT layer, table_name, 'postgres_ecommerce_db/' || table_name || '/year=2026/month=08/day=05' AS folder,
       row_count, revenue
FROM totals
