-- A full rebuild of the fact, showing the dates that the newest load affects.
WITH batch AS (
    SELECT * FROM order_increments WHERE snapshot_date = (SELECT max(snapshot_date) FROM order_increments)
), replaced AS (
    SELECT *
    FROM order_increments SEMI JOIN batch USING (order_id)
    WHERE snapshot_date < (SELECT max(snapshot_date) FROM batch)
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1
), orders AS (
    SELECT * FROM order_increments
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1 OR order_id IS NULL
), fact AS (
    SELECT created_at::DATE AS order_date,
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
    FROM orders
    GROUP BY ALL
)
SELECT *,
       EXISTS (FROM (FROM batch UNION ALL FROM replaced) WHERE created_at::DATE IS NOT DISTINCT FROM order_date)
           AS refreshed
FROM fact
