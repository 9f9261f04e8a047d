-- The current orders, and what the newest load did to each.
WITH loads AS (
    SELECT *, snapshot_date = (SELECT max(snapshot_date) FROM order_increments) AS in_batch
    FROM order_increments
    WHERE order_id IS NOT NULL
), stored AS (
    SELECT * FROM loads WHERE NOT in_batch
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1
), merged AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1
)
SELECT b.* EXCLUDE (in_batch),
       CASE WHEN NOT b.in_batch THEN 'untouched'
            WHEN a.order_id IS NULL THEN 'inserted'
            WHEN (a.user_id, a.order_status, a.order_amount, a.created_at)
                 IS DISTINCT FROM (b.user_id, b.order_status, b.order_amount, b.created_at) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged b LEFT JOIN stored a ON a.order_id = b.order_id
