-- The daily sales fact of all loads so far, today's included.
WITH earlier AS (
    SELECT * FROM order_increments WHERE snapshot_date < DATE '2026-08-05'
), marked AS (
    SELECT *, DATE '2026-08-05' AS snapshot_date, (SELECT max(created_at) FROM earlier) AS watermark FROM shop_orders
), landed AS (
    SELECT *
    FROM marked
    WHERE created_at < TIMESTAMP '2026-08-06' AND (watermark IS NULL OR created_at > watermark - INTERVAL 24 HOUR)
       OR created_at IS NULL AND NOT EXISTS (FROM earlier)
), orders AS (
    SELECT *
    FROM (FROM earlier UNION ALL SELECT * EXCLUDE (watermark) FROM landed)
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1 OR order_id IS NULL
)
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
