-- Customers by their segments on two consecutive dates.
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
), pairs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM dates
    QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT * FROM pairs JOIN customers USING (snapshot_date)
), earlier AS (
    SELECT pairs.*, user_id, total, segment FROM pairs JOIN customers ON customers.snapshot_date = previous_date
)
SELECT snapshot_date, previous_date,
       coalesce(earlier.segment, 'Absent') AS from_segment,
       coalesce(later.segment, 'Absent') AS to_segment,
       count(*) AS user_count,
       sum(coalesce(later.total, 0) - coalesce(earlier.total, 0))::DOUBLE AS spend_change
FROM earlier FULL JOIN later USING (snapshot_date, previous_date, user_id)
GROUP BY ALL
