-- The order figures of every buyer.
SELECT user_id,
       count(order_id) AS total_orders,
       count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
       coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0)::DOUBLE AS lifetime_spend,
       min(created_at) AS first_order_date,
       max(created_at) AS most_recent_order_date
FROM shop_orders
GROUP BY ALL
