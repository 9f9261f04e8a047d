-- What bronze holds of each source table.
WITH landed AS (
    SELECT 'users' AS table_name, 'user_id,full_name,email,signup_date' AS column_names, count(*) AS row_count,
           4 * count(*) - count(user_id) - count(full_name) - count(email) - count(signup_date) AS null_cells
    FROM shop_users
    UNION ALL
    SELECT 'orders', 'order_id,user_id,order_status,order_amount,created_at', count(*),
           5 * count(*) - count(order_id) - count(user_id) - count(order_status) - count(order_amount)
               - count(created_at)
    FROM shop_orders
)
SELECT table_name, 'prod' AS environment,
       'postgres_ecommerce_db/' || table_name || '/year=2026/month=08/day=05' AS folder,
       column_names, row_count, null_cells
FROM landed
