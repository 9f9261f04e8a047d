-- The customer dimension of every date that both tables have.
WITH stats AS (
    SELECT snapshot_date, user_id,
           count(order_id) AS total_orders,
           count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS spend,
           min(created_at) AS first_order_date,
           max(created_at) AS most_recent_order_date
    FROM order_snapshots
    GROUP BY ALL
)
SELECT snapshot_date,
       user_id, full_name, lower(email) AS email, signup_date, signup_date::DATE AS signup_day,
       coalesce(total_orders, 0) AS total_orders,
       coalesce(completed_orders, 0) AS completed_orders,
       coalesce(spend, 0)::DOUBLE AS lifetime_spend,
       first_order_date, most_recent_order_date,
       CASE WHEN spend >= 200 THEN 'VIP' WHEN spend > 0 THEN 'Active' ELSE 'Inactive' END AS customer_segment
FROM user_snapshots LEFT JOIN stats USING (snapshot_date, user_id)
WHERE snapshot_date IN (SELECT snapshot_date FROM order_snapshots)
