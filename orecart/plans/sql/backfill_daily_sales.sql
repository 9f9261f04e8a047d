-- The daily sales fact of every date that both tables have.
SELECT snapshot_date,
       created_at::DATE AS order_date,
       year(created_at) AS order_year,
       month(created_at) AS order_month,
       day(created_at) AS order_day,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS unique_buyers,
       count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
       count(*) FILTER (upper(order_status) = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (upper(order_status) = 'PENDING') AS pending_orders,
       coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)::DOUBLE AS total_revenue,
       coalesce(avg(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS average_order_value
FROM order_snapshots
WHERE snapshot_date IN (SELECT snapshot_date FROM user_snapshots)
GROUP BY ALL
