-- Runs of consecutive dates with equal values: within a run, the date's number less the row's is constant.
WITH dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS date_no
    FROM (SELECT DISTINCT snapshot_date FROM user_snapshots)
), kept AS (
    SELECT * FROM user_snapshots WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, user_id ORDER BY signup_date DESC, full_name DESC, email DESC
    ) = 1
), states AS (
    SELECT user_id, full_name, lower(kept.email) AS email, signup_date, snapshot_date, date_no,
           date_no - row_number() OVER (
               PARTITION BY user_id, full_name, lower(kept.email), signup_date ORDER BY snapshot_date
           ) AS run
    FROM kept JOIN dates USING (snapshot_date)
), runs AS (
    SELECT user_id, full_name, email, signup_date, run, min(snapshot_date) AS valid_from, max(date_no) + 1 AS date_no
    FROM states
    GROUP BY ALL
)
SELECT user_id, full_name, email, signup_date, valid_from, snapshot_date AS valid_to, valid_to IS NULL AS is_current,
       row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS version_no
FROM runs LEFT JOIN dates USING (date_no)
