-- The ten known customers who spent most in each month.
WITH spent AS (
    SELECT date_trunc('month', created_at)::DATE AS order_month, user_id, count(*) AS completed_orders,
           sum(order_amount) AS total
    FROM shop_orders
    WHERE upper(order_status) = 'COMPLETED' AND created_at IS NOT NULL
    GROUP BY ALL
    HAVING total > 0
)
SELECT order_month, row_number() OVER (PARTITION BY order_month ORDER BY total DESC, user_id) AS spend_rank,
       user_id, email, completed_orders, total::DOUBLE AS spend
FROM spent JOIN (SELECT user_id, min(lower(email)) AS email FROM shop_users GROUP BY ALL) USING (user_id)
QUALIFY spend_rank <= 10
