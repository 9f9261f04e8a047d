-- Each order counts in its own quarter hour's window and the three before it.
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, created_at) - unnest([0, 15, 30, 45]) * INTERVAL 1 MINUTE AS window_start
    FROM shop_orders
    WHERE created_at IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS order_rows,
       count(*) FILTER (upper(order_status) = 'CANCELLED') AS cancelled_orders,
       coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)::DOUBLE AS revenue
FROM placed
GROUP BY ALL
