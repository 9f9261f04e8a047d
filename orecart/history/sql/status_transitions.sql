-- Orders by their statuses on two consecutive dates.
WITH pairs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM order_snapshots)
), kept AS (
    SELECT *, if(upper(order_status) IN ('COMPLETED', 'CANCELLED', 'PENDING'), upper(order_status), 'OTHER') AS status
    FROM order_snapshots
    QUALIFY row_number() OVER (
                PARTITION BY snapshot_date, order_id
                ORDER BY created_at DESC, user_id DESC, order_status DESC, order_amount DESC
            ) = 1
), moves AS (
    SELECT pairs.*, a.status AS from_status, b.status AS to_status, count(*) AS order_count,
           coalesce(sum(b.order_amount), 0)::DOUBLE AS total_amount
    FROM pairs
    JOIN kept a ON a.snapshot_date = previous_date
    JOIN kept b ON b.snapshot_date = pairs.snapshot_date AND b.order_id = a.order_id
    GROUP BY ALL
)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY snapshot_date, from_status) AS share FROM moves
