-- The wait for a first completed order, by sign-up week.
WITH signups AS (
    SELECT user_id, min(signup_date) AS signup_date
    FROM shop_users
    WHERE user_id IS NOT NULL AND signup_date IS NOT NULL
    GROUP BY ALL
), delays AS (
    SELECT s.user_id, signup_date, (epoch_us(min(created_at)) - epoch_us(signup_date)) / 1e6 AS seconds
    FROM signups s LEFT JOIN shop_orders o
      ON o.user_id = s.user_id AND created_at >= signup_date AND upper(order_status) = 'COMPLETED'
    GROUP BY s.user_id, signup_date
)
SELECT date_trunc('week', signup_date)::DATE AS signup_week,
       count(*) AS signups,
       count(seconds) AS converted,
       count(*) FILTER (seconds < 86400) AS within_1d,
       count(*) FILTER (seconds < 7 * 86400) AS within_7d,
       count(*) FILTER (seconds < 30 * 86400) AS within_30d,
       median(seconds) AS median_delay_seconds
FROM delays
GROUP BY ALL
