-- The loads up to the cut-off folded into one, and the later loads as they are.
SELECT order_id, user_id, order_status, order_amount, created_at, DATE '2026-07-24' AS snapshot_date, loaded_on
FROM (
    SELECT *, snapshot_date AS loaded_on
    FROM order_increments
    WHERE snapshot_date <= DATE '2026-07-24'
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1 OR order_id IS NULL
)
UNION ALL
SELECT *, snapshot_date FROM order_increments WHERE snapshot_date > DATE '2026-07-24'
