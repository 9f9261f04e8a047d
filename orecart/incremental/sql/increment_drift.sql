-- The orders on which the loads and the latest full snapshot disagree.
WITH whole AS (
    SELECT *
    FROM order_snapshots
    WHERE order_id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM order_snapshots)
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1
), loaded AS (
    SELECT *
    FROM order_increments
    WHERE order_id IS NOT NULL AND snapshot_date <= (SELECT max(snapshot_date) FROM order_snapshots)
    QUALIFY row_number() OVER (
                PARTITION BY order_id
                ORDER BY snapshot_date DESC, created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1
), compared AS (
    SELECT coalesce(a.order_id, b.order_id) AS order_id,
           CASE WHEN b.order_id IS NULL THEN 'missed' WHEN a.order_id IS NULL THEN 'deleted' ELSE 'stale' END AS drift,
           concat_ws(
               ',',
               if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL),
               if(a.order_status IS DISTINCT FROM b.order_status, 'order_status', NULL),
               if(a.order_amount IS DISTINCT FROM b.order_amount, 'order_amount', NULL),
               if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL)
           ) AS differing,
           a.order_status AS full_status,
           b.order_status AS incremental_status
    FROM whole a FULL JOIN loaded b ON a.order_id = b.order_id
)
SELECT order_id, drift, if(drift = 'stale', differing, NULL) AS differing_columns, full_status, incremental_status
FROM compared
WHERE drift <> 'stale' OR differing <> ''
