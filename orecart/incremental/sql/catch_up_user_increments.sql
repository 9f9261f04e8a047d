-- Five loads in a row. The source stands still, so a load reaches the newest sign-up before its day ends.
WITH days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT unnest(generate_series(DATE '2026-07-30', DATE '2026-08-05', INTERVAL 1 DAY))::DATE AS snapshot_date)
    WHERE isodow(snapshot_date) <= 5
), runs AS (
    SELECT *, (SELECT max(signup_date) FROM shop_users WHERE signup_date < previous_date + 1) AS watermark FROM days
)
SELECT shop_users.*, snapshot_date, watermark
FROM shop_users JOIN runs
  ON signup_date < snapshot_date + 1 AND (watermark IS NULL OR signup_date > watermark - INTERVAL 24 HOUR)
  OR signup_date IS NULL AND previous_date IS NULL
