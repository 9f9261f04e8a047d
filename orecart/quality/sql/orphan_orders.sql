-- The order figures of buyers that have no user row.
WITH stats AS (
    SELECT user_id,
           count(order_id) AS total_orders,
           count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS spend,
           min(created_at) AS first_order_date,
           max(created_at) AS most_recent_order_date
    FROM shop_orders ANTI JOIN shop_users USING (user_id)
    GROUP BY ALL
)
SELECT user_id,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN last_seen IS NULL THEN 'unknown' ELSE 'deleted' END AS cause,
       last_seen, total_orders, completed_orders, spend::DOUBLE AS lifetime_spend,
       first_order_date, most_recent_order_date
FROM stats
LEFT JOIN (SELECT user_id, max(snapshot_date) AS last_seen FROM user_snapshots GROUP BY ALL) USING (user_id)
