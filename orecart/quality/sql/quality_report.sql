-- The failures of the default tests. Correct gold has none.
WITH results (layer, table_name, column_name, check_name, failures) AS (
    SELECT 'silver', 'stg_orders', 'order_id', 'not_null', count(*) FROM shop_orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'silver', 'stg_orders', 'order_id', 'unique', count(*)
    FROM (SELECT order_id FROM shop_orders GROUP BY ALL HAVING count(order_id) > 1)
    UNION ALL
    SELECT 'silver', 'stg_users', 'user_id', 'not_null', count(*) FROM shop_users WHERE user_id IS NULL
    UNION ALL
    SELECT 'silver', 'stg_users', 'user_id', 'unique', count(*)
    FROM (SELECT user_id FROM shop_users GROUP BY ALL HAVING count(user_id) > 1)
    UNION ALL
    SELECT 'silver', 'stg_orders', 'clean_order_status', 'accepted_values', count(*)
    FROM shop_orders WHERE upper(order_status) NOT IN ('COMPLETED', 'CANCELLED', 'PENDING')
    UNION ALL
    SELECT 'silver', 'stg_orders', 'user_id', 'relationships', count(user_id)
    FROM shop_orders ANTI JOIN shop_users USING (user_id)
    UNION ALL
    SELECT 'gold', 'dim_users', 'customer_segment', 'accepted_values', 0
    UNION ALL
    SELECT 'gold', 'fct_daily_sales', 'order_date', 'unique', 0
)
SELECT *, failures = 0 AS passed FROM results
