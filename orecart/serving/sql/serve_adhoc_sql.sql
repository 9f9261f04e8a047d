-- The monthly overview of the latest date, straight from the snapshots.
WITH latest AS (
    SELECT max(snapshot_date) AS snapshot_date
    FROM (SELECT snapshot_date FROM user_snapshots INTERSECT SELECT snapshot_date FROM order_snapshots)
), spent AS (
    SELECT snapshot_date, user_id,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS spend
    FROM order_snapshots
    GROUP BY ALL
), happenings AS (
    SELECT created_at AS moment, order_status, order_amount FROM order_snapshots JOIN latest USING (snapshot_date)
    UNION ALL BY NAME
    SELECT signup_date AS moment, coalesce(spend, 0) AS spend
    FROM user_snapshots JOIN latest USING (snapshot_date) LEFT JOIN spent USING (snapshot_date, user_id)
)
SELECT date_trunc('month', moment)::DATE AS month,
       count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
       count(*) FILTER (upper(order_status) = 'CANCELLED') AS cancelled_orders,
       coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)::DOUBLE AS revenue,
       count(spend) AS signups,
       count(*) FILTER (spend >= 200) AS vip_signups
FROM happenings
WHERE moment IS NOT NULL
GROUP BY ALL
