-- The orders that are new on the run date.
WITH earlier AS (
    SELECT * FROM order_increments WHERE snapshot_date < DATE '2026-08-05'
), marked AS (
    SELECT *, DATE '2026-08-05' AS snapshot_date, (SELECT max(created_at) FROM earlier) AS watermark FROM shop_orders
), landed AS (
    SELECT *
    FROM marked
    WHERE created_at < TIMESTAMP '2026-08-06' AND (watermark IS NULL OR created_at > watermark - INTERVAL 24 HOUR)
       OR created_at IS NULL AND NOT EXISTS (FROM earlier)
)
SELECT * FROM landed
