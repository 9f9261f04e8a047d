-- Orders within a minute of the previous one with the same buyer and amount.
WITH entries AS (
    SELECT order_id, user_id, order_amount, min(created_at) AS created_at
    FROM shop_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_amount IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(order_id) OVER burst AS previous_order_id,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER burst)) / 1e6 AS gap_seconds
FROM entries
WINDOW burst AS (PARTITION BY user_id, order_amount ORDER BY created_at, order_id)
QUALIFY gap_seconds <= 60
