-- Monthly sales by the buyer's present segment.
WITH spent AS (
    SELECT user_id, coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS spend
    FROM shop_orders SEMI JOIN shop_users USING (user_id)
    GROUP BY ALL
), sales AS (
    SELECT date_trunc('month', created_at)::DATE AS order_month,
           CASE WHEN spend IS NULL THEN 'Unknown' WHEN spend >= 200 THEN 'VIP' WHEN spend > 0 THEN 'Active'
                ELSE 'Inactive' END AS customer_segment,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT user_id) AS unique_buyers,
           coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS revenue
    FROM shop_orders LEFT JOIN spent USING (user_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (revenue), revenue::DOUBLE AS total_revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY order_month), 0)::DOUBLE AS revenue_share
FROM sales
