-- The newest version of each order among the loads up to a date.
SELECT *, if(order_id IS NULL, snapshot_date, min(snapshot_date) OVER (PARTITION BY order_id)) AS first_loaded
FROM order_increments
WHERE snapshot_date <= DATE '2026-08-02'
QUALIFY row_number() OVER (
            PARTITION BY order_id
            ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
        ) = 1 OR order_id IS NULL
