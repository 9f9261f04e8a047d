-- A session begins wherever a buyer paused for more than half an hour.
WITH paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE AS begins
    FROM shop_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no FROM paused
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS order_rows,
       coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)::DOUBLE AS revenue
FROM numbered
GROUP BY user_id, session_no
