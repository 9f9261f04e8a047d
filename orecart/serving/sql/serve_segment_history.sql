-- The size of each segment on every date that both tables have.
WITH spent AS (
    SELECT snapshot_date, user_id,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS spend
    FROM order_snapshots
    GROUP BY ALL
), segments AS (
    SELECT snapshot_date,
           CASE WHEN spend >= 200 THEN 'VIP' WHEN spend > 0 THEN 'Active' ELSE 'Inactive' END AS customer_segment,
           count(*) AS user_rows,
           sum(coalesce(spend, 0))::DOUBLE AS total_spend
    FROM user_snapshots LEFT JOIN spent USING (snapshot_date, user_id)
    WHERE snapshot_date IN (SELECT snapshot_date FROM order_snapshots)
    GROUP BY ALL
)
SELECT *, user_rows / sum(user_rows) OVER (PARTITION BY snapshot_date) AS user_share FROM segments
