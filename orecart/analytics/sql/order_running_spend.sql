-- Every order with its buyer's totals up to that moment.
WITH running AS (
    SELECT *, count(*) OVER so_far AS orders_to_date,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED') OVER so_far, 0) AS spend,
           max(created_at) OVER (so_far GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_order_at
    FROM shop_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY created_at)
)
SELECT order_id, user_id, order_status, order_amount, created_at, orders_to_date, spend::DOUBLE AS spend_to_date,
       CASE WHEN spend >= 200 THEN 'VIP' WHEN spend > 0 THEN 'Active' ELSE 'Inactive' END AS segment_to_date,
       previous_order_at
FROM running
