-- Each sign-up month by the months since.
WITH signups AS (
    SELECT user_id, min(signup_date) AS signup_date
    FROM shop_users
    WHERE user_id IS NOT NULL AND signup_date IS NOT NULL
    GROUP BY ALL
), members AS (
    SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM signups
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, created_at) AS month_offset, cohort_users,
           count(DISTINCT user_id) AS active_users,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS total
    FROM shop_orders JOIN members USING (user_id)
    WHERE created_at >= cohort_month
    GROUP BY ALL
)
SELECT * EXCLUDE (total), active_users / cohort_users AS retention, total::DOUBLE AS revenue,
       sum(total) OVER (PARTITION BY cohort_month ORDER BY month_offset)::DOUBLE / cohort_users AS value_per_user
FROM cells
