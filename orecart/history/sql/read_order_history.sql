-- The size of each snapshot in a range of run dates.
SELECT snapshot_date, strftime(snapshot_date, 'year=%Y/month=%m/day=%d') AS partition_path,
       count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_orders,
       coalesce(sum(order_amount), 0)::DOUBLE AS total_amount,
       max(created_at) AS newest_order
FROM order_snapshots
WHERE snapshot_date BETWEEN DATE '2025-06-30' AND DATE '2026-08-03'
GROUP BY ALL
