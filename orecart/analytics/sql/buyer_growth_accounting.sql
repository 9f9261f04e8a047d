-- Each month's buyers by whether and when they bought before.
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS order_month
    FROM shop_orders
    WHERE upper(order_status) = 'COMPLETED' AND user_id IS NOT NULL AND created_at IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM active
), states AS (
    SELECT *
    FROM (SELECT *, order_month = min(order_month) OVER (PARTITION BY user_id) AS is_first FROM active)
    FULL JOIN (SELECT user_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, true AS was_active FROM active)
        USING (user_id, order_month)
)
SELECT order_month,
       count(is_first) AS active_buyers,
       count(*) FILTER (is_first) AS new_buyers,
       count(is_first) FILTER (was_active) AS retained_buyers,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returning_buyers,
       count(was_active) FILTER (is_first IS NULL) AS lost_buyers
FROM months LEFT JOIN states USING (order_month)
GROUP BY ALL
