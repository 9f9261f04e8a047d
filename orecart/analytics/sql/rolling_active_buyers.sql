-- Distinct buyers counted afresh for every day and span.
WITH calendar AS (
    SELECT unnest(generate_series(min(created_at::DATE), max(created_at::DATE), INTERVAL 1 DAY))::DATE AS order_date
    FROM shop_orders
)
SELECT order_date,
       count(DISTINCT user_id) FILTER (created_at::DATE = order_date) AS buyers_1d,
       count(DISTINCT user_id) FILTER (created_at::DATE > order_date - 7) AS buyers_7d,
       count(DISTINCT user_id) AS buyers_30d,
       buyers_1d / nullif(buyers_30d, 0) AS stickiness
FROM calendar LEFT JOIN shop_orders ON created_at::DATE BETWEEN order_date - 29 AND order_date
GROUP BY order_date
