-- The pending orders of each date by age.
SELECT snapshot_date,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'future' WHEN age < 2 THEN '0-1'
            WHEN age < 8 THEN '2-7' WHEN age < 31 THEN '8-30' ELSE '31+' END AS age_band,
       count(*) AS pending_orders,
       count(DISTINCT user_id) AS unique_buyers,
       coalesce(sum(order_amount), 0)::DOUBLE AS pending_amount,
       min(created_at) AS oldest_order
FROM (SELECT *, snapshot_date - created_at::DATE AS age FROM order_snapshots)
WHERE upper(order_status) = 'PENDING'
GROUP BY ALL
