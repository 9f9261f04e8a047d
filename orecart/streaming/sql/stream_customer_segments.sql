-- Buyers by the newest version of each order.
WITH orders AS (
    SELECT * FROM order_increments WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1
), buyers AS (
    SELECT user_id, count(*) AS total_orders, count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS spend
    FROM orders
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, total_orders, completed_orders, spend::DOUBLE AS lifetime_spend,
       CASE WHEN spend >= 200 THEN 'VIP' WHEN spend > 0 THEN 'Active' ELSE 'Inactive' END AS customer_segment
FROM buyers
