-- The orders that first arrived at or behind the watermark.
WITH firsts AS (
    SELECT order_id, snapshot_date AS first_loaded, min(created_at) AS created_at
    FROM order_increments
    WHERE order_id IS NOT NULL
    GROUP BY order_id, snapshot_date
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY order_id)
), marked AS (
    SELECT *, (SELECT max(i.created_at) FROM order_increments i WHERE i.snapshot_date < first_loaded) AS watermark
    FROM firsts
)
SELECT *,
       (epoch_us(watermark) - epoch_us(created_at)) // 86400000000 + 1 AS lookback_days,
       first_loaded - created_at::DATE AS days_late
FROM marked
WHERE created_at <= watermark
