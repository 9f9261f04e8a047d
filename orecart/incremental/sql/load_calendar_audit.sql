-- Every scheduled or actual load of both tables.
WITH loads AS (
    SELECT 'users' AS table_name, snapshot_date, user_id AS id,
           row_number() OVER (PARTITION BY snapshot_date, user_id, full_name, email, signup_date) AS copy_no
    FROM user_increments
    UNION ALL
    SELECT 'orders', snapshot_date, order_id,
           row_number() OVER (PARTITION BY snapshot_date, order_id, user_id, order_status, order_amount, created_at)
    FROM order_increments
), figures AS (
    SELECT table_name, snapshot_date, count(*) AS size, count(*) FILTER (copy_no > 1) AS repeats,
           count(DISTINCT id) FILTER (snapshot_date = debut) AS debuts
    FROM (SELECT *, min(snapshot_date) OVER (PARTITION BY table_name, id) AS debut FROM loads)
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM loads
)
SELECT table_name, snapshot_date,
       CASE WHEN isodow(snapshot_date) > 5 THEN 'off_schedule' WHEN size > 0 THEN 'loaded' ELSE 'missing' END AS state,
       coalesce(size, 0) AS row_count, coalesce(repeats, 0) AS repeated_rows, coalesce(debuts, 0) AS new_keys
FROM (SELECT unnest(['users', 'orders']) AS table_name, snapshot_date FROM calendar)
LEFT JOIN figures USING (table_name, snapshot_date)
WHERE isodow(snapshot_date) <= 5 OR size > 0
