-- Each order with its buyer as the last dimension before it showed them.
WITH dates AS (
    SELECT snapshot_date FROM user_snapshots INTERSECT SELECT snapshot_date FROM order_snapshots
), spent AS (
    SELECT snapshot_date, user_id,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS spend
    FROM order_snapshots
    GROUP BY ALL
), customers AS (
    SELECT DISTINCT snapshot_date, user_id, coalesce(spend, 0) AS total,
           CASE WHEN spend >= 200 THEN 'VIP' WHEN spend > 0 THEN 'Active' ELSE 'Inactive' END AS segment
    FROM user_snapshots LEFT JOIN spent USING (snapshot_date, user_id)
    WHERE user_id IS NOT NULL
), orders AS (
    SELECT *, (SELECT max(snapshot_date) FROM dates WHERE snapshot_date < created_at::DATE) AS dim_date
    FROM shop_orders
)
SELECT orders.*, total::DOUBLE AS spend_then, segment AS segment_then
FROM orders LEFT JOIN customers ON snapshot_date = dim_date AND customers.user_id = orders.user_id
