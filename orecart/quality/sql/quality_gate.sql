-- The checks that each date fails, and the date that readers are served.
WITH orders AS (
    SELECT snapshot_date,
           count(order_id) < count(*) AS null_ids,
           count(DISTINCT order_id) < count(order_id) AS repeated_ids,
           bool_or(upper(order_status) NOT IN ('COMPLETED', 'CANCELLED', 'PENDING')) AS odd_status,
           bool_or(user_id IS NOT NULL AND known IS NULL) AS strangers
    FROM order_snapshots
    LEFT JOIN (SELECT DISTINCT snapshot_date, user_id, true AS known FROM user_snapshots) USING (snapshot_date, user_id)
    GROUP BY ALL
), users AS (
    SELECT snapshot_date,
           count(user_id) < count(*) AS null_ids,
           count(DISTINCT user_id) < count(user_id) AS repeated_ids
    FROM user_snapshots
    GROUP BY ALL
), verdicts AS (
    SELECT snapshot_date,
           concat_ws(
               ',',
               if(orders.null_ids, 'order_id_not_null', NULL),
               if(orders.repeated_ids, 'order_id_unique', NULL),
               if(users.null_ids, 'user_id_not_null', NULL),
               if(users.repeated_ids, 'user_id_unique', NULL),
               if(odd_status, 'status_accepted', NULL),
               if(strangers, 'user_exists', NULL)
           ) AS failed_checks
    FROM orders JOIN users USING (snapshot_date)
)
SELECT *, failed_checks = '' AS published,
       max(if(failed_checks = '', snapshot_date, NULL)) OVER (ORDER BY snapshot_date) AS served_date
FROM verdicts
