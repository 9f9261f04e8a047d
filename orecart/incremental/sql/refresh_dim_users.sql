-- A full rebuild of the customer dimension from the current users and orders.
WITH users AS (
    SELECT * FROM user_increments WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
                PARTITION BY user_id ORDER BY snapshot_date DESC, signup_date DESC, full_name DESC, email DESC
            ) = 1
), orders AS (
    SELECT * FROM order_increments
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1 OR order_id IS NULL
), stats AS (
    SELECT user_id,
           count(order_id) AS total_orders,
           count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS spend,
           min(created_at) AS first_order_date,
           max(created_at) AS most_recent_order_date
    FROM orders
    GROUP BY ALL
)
SELECT user_id, full_name, lower(email) AS email, signup_date, signup_date::DATE AS signup_day,
       coalesce(total_orders, 0) AS total_orders,
       coalesce(completed_orders, 0) AS completed_orders,
       coalesce(spend, 0)::DOUBLE AS lifetime_spend,
       first_order_date, most_recent_order_date,
       CASE WHEN spend >= 200 THEN 'VIP' WHEN spend > 0 THEN 'Active' ELSE 'Inactive' END AS customer_segment
FROM users LEFT JOIN stats USING (user_id)
