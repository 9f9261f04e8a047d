-- The sales figures counted afresh for every period.
SELECT grain, date_trunc(grain, created_at)::DATE AS period_start,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS unique_buyers,
       count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
       count(*) FILTER (upper(order_status) = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (upper(order_status) = 'PENDING') AS pending_orders,
       coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)::DOUBLE AS total_revenue,
       coalesce(avg(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS average_order_value
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM shop_orders WHERE created_at IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'total', NULL,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS unique_buyers,
       count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
       count(*) FILTER (upper(order_status) = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (upper(order_status) = 'PENDING') AS pending_orders,
       coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)::DOUBLE AS total_revenue,
       coalesce(avg(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS average_order_value
FROM shop_orders
