-- The newest customer dimension by segment and sign-up month.
WITH spent AS (
    SELECT snapshot_date, user_id,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS spend
    FROM order_snapshots
    GROUP BY ALL
)
SELECT snapshot_date,
       CASE WHEN spend >= 200 THEN 'VIP' WHEN spend > 0 THEN 'Active' ELSE 'Inactive' END AS customer_segment,
       date_trunc('month', signup_date)::DATE AS signup_month,
       count(*) AS user_rows,
       sum(coalesce(spend, 0))::DOUBLE AS total_spend,
       avg(coalesce(spend, 0)) AS average_spend
FROM user_snapshots LEFT JOIN spent USING (snapshot_date, user_id)
WHERE snapshot_date = (
    SELECT max(snapshot_date)
    FROM (SELECT snapshot_date FROM user_snapshots INTERSECT SELECT snapshot_date FROM order_snapshots)
)
GROUP BY ALL
