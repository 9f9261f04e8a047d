-- From revenue in the fact to spend in the dimension, by month.
WITH orders AS (
    SELECT date_trunc('month', created_at)::DATE AS order_month, user_id,
           coalesce(if(upper(order_status) = 'COMPLETED', order_amount, 0), 0)::DECIMAL(28, 2) AS amount,
           (SELECT count(*) FROM shop_users u WHERE u.user_id = o.user_id) AS user_rows
    FROM shop_orders o
)
SELECT order_month,
       sum(amount)::DOUBLE AS fact_revenue,
       sum(if(user_id IS NULL, amount, 0))::DOUBLE AS no_user_revenue,
       sum(if(user_id IS NOT NULL AND user_rows = 0, amount, 0))::DOUBLE AS unknown_user_revenue,
       sum(amount * greatest(user_rows - 1, 0))::DOUBLE AS repeated_user_revenue,
       sum(amount * user_rows)::DOUBLE AS dim_spend
FROM orders
GROUP BY ALL
