-- The differences between each snapshot and the one before it.
WITH pairs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM order_snapshots)
), kept AS (
    SELECT * FROM order_snapshots WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
                PARTITION BY snapshot_date, order_id
                ORDER BY created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1
), later AS (
    SELECT snapshot_date, order_id, user_id, order_status, order_amount, created_at FROM kept
), earlier AS (
    SELECT pairs.snapshot_date, order_id, user_id, order_status, order_amount, created_at
    FROM kept JOIN pairs ON kept.snapshot_date = previous_date
)
SELECT b.*, 'update' AS change_type,
       concat_ws(
           ',',
           if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL),
           if(a.order_status IS DISTINCT FROM b.order_status, 'order_status', NULL),
           if(a.order_amount IS DISTINCT FROM b.order_amount, 'order_amount', NULL),
           if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL)
       ) AS changed_columns
FROM later b JOIN earlier a USING (snapshot_date, order_id)
WHERE changed_columns <> ''
UNION ALL
SELECT *, 'insert', NULL FROM later ANTI JOIN earlier USING (snapshot_date, order_id)
UNION ALL
SELECT *, 'delete', NULL FROM earlier ANTI JOIN later USING (snapshot_date, order_id)
