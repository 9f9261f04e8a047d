"""Spark SQL queries for the standard dashboards. They reference only tables and views in the gold catalog.

Gold stores monetary amounts as doubles, so they are cast back to decimals before summing.
"""

SEGMENTS_BY_SIGNUP_MONTH = """
SELECT snapshot_date,
       customer_segment,
       trunc(signup_day, 'month') AS signup_month,
       count(*) AS user_rows,
       double(sum(CAST(lifetime_spend AS DECIMAL(28, 2)))) AS total_spend,
       double(sum(CAST(lifetime_spend AS DECIMAL(28, 2)))) / count(*) AS average_spend
FROM dim_users
GROUP BY ALL
"""

SEGMENTS_OVER_TIME = """
SELECT snapshot_date,
       customer_segment,
       count(*) AS user_rows,
       double(sum(CAST(lifetime_spend AS DECIMAL(28, 2)))) AS total_spend,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS user_share
FROM dim_users_history
GROUP BY snapshot_date, customer_segment
"""

MONTHLY_OVERVIEW = """
WITH sales AS (
    SELECT trunc(order_date, 'month') AS month,
           sum(completed_orders) AS completed_orders,
           sum(cancelled_orders) AS cancelled_orders,
           sum(CAST(total_revenue AS DECIMAL(28, 2))) AS revenue
    FROM fct_daily_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), accounts AS (
    SELECT trunc(signup_day, 'month') AS month,
           count(*) AS signups,
           count_if(customer_segment = 'VIP') AS vip_signups
    FROM dim_users
    WHERE signup_day IS NOT NULL
    GROUP BY ALL
)
SELECT month,
       coalesce(completed_orders, 0) AS completed_orders,
       coalesce(cancelled_orders, 0) AS cancelled_orders,
       double(coalesce(revenue, 0)) AS revenue,
       coalesce(signups, 0) AS signups,
       coalesce(vip_signups, 0) AS vip_signups
FROM sales FULL JOIN accounts USING (month)
"""

DASHBOARDS = {
    "segments_by_signup_month": SEGMENTS_BY_SIGNUP_MONTH,
    "segments_over_time": SEGMENTS_OVER_TIME,
    "monthly_overview": MONTHLY_OVERVIEW,
}
