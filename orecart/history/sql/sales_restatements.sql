-- Past days whose figures differ between two consecutive dates.
WITH pairs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM order_snapshots)
), days AS (
    SELECT snapshot_date, created_at::DATE AS order_date, count(DISTINCT order_id) AS orders,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS revenue
    FROM order_snapshots
    GROUP BY ALL
), later AS (
    SELECT * FROM pairs JOIN days USING (snapshot_date)
), earlier AS (
    SELECT pairs.*, order_date, orders, revenue FROM pairs JOIN days ON days.snapshot_date = previous_date
)
SELECT snapshot_date, previous_date, order_date,
       coalesce(earlier.orders, 0) AS old_orders,
       coalesce(later.orders, 0) AS new_orders,
       coalesce(earlier.revenue, 0)::DOUBLE AS old_revenue,
       coalesce(later.revenue, 0)::DOUBLE AS new_revenue,
       (coalesce(later.revenue, 0) - coalesce(earlier.revenue, 0))::DOUBLE AS revenue_change
FROM earlier FULL JOIN later USING (snapshot_date, previous_date, order_date)
WHERE order_date < previous_date AND (old_orders <> new_orders OR revenue_change <> 0)
