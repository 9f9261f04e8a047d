-- Orders and revenue by date and by user, from the loads and from the full extract, and the orders that differ.
WITH stored AS (
    SELECT * EXCLUDE (snapshot_date) FROM order_increments
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1 OR order_id IS NULL
), extracted AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (
                PARTITION BY order_id ORDER BY created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1 OR order_id IS NULL
), sides AS (
    SELECT *, count(*) OVER (PARTITION BY order_id, user_id, order_status, order_amount, created_at) = 1 AS corrected,
           if(upper(order_status) = 'COMPLETED', order_amount, NULL) AS earned
    FROM (SELECT *, true AS is_old FROM stored UNION ALL SELECT *, false FROM extracted)
), keyed AS (
    SELECT 'fct_daily_sales' AS model, created_at::DATE AS order_date, NULL::BIGINT AS user_id,
           order_id, earned, is_old, corrected
    FROM sides
    UNION ALL
    SELECT 'dim_users', NULL, user_id, order_id, earned, is_old, corrected
    FROM (SELECT DISTINCT user_id FROM user_increments WHERE user_id IS NOT NULL) LEFT JOIN sides USING (user_id)
)
SELECT model, order_date, user_id,
       count(order_id) FILTER (is_old) AS old_orders, count(order_id) FILTER (NOT is_old) AS new_orders,
       coalesce(sum(earned) FILTER (is_old), 0)::DOUBLE AS old_revenue,
       coalesce(sum(earned) FILTER (NOT is_old), 0)::DOUBLE AS new_revenue,
       count(DISTINCT order_id) FILTER (corrected) AS corrected_orders
FROM keyed
GROUP BY ALL
