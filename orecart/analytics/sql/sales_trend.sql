-- Daily revenue with moving figures.
WITH calendar AS (
    SELECT unnest(generate_series(min(created_at::DATE), max(created_at::DATE), INTERVAL 1 DAY))::DATE AS order_date
    FROM shop_orders
), days AS (
    SELECT order_date, coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS revenue
    FROM calendar LEFT JOIN shop_orders ON created_at::DATE = order_date
    GROUP BY ALL
)
SELECT order_date, days.revenue::DOUBLE AS revenue,
       avg(days.revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS average_7d,
       avg(days.revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING) AS average_28d,
       sum(days.revenue) OVER (PARTITION BY last_day(order_date) ORDER BY order_date)::DOUBLE AS month_to_date,
       (days.revenue - lag(days.revenue, 7) OVER (ORDER BY order_date))::DOUBLE AS week_change,
       (days.revenue - lag(days.revenue, 364) OVER (ORDER BY order_date))::DOUBLE AS year_change
FROM days
