-- Each day against the median of the same weekday in the eight weeks before.
WITH calendar AS (
    SELECT unnest(generate_series(min(created_at::DATE), max(created_at::DATE), INTERVAL 1 DAY))::DATE AS order_date
    FROM shop_orders
), days AS (
    SELECT order_date, coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS revenue
    FROM calendar LEFT JOIN shop_orders ON created_at::DATE = order_date
    GROUP BY ALL
), baselines AS (
    SELECT today.order_date, today.revenue AS amount, earlier.revenue AS earlier_amount,
           median(earlier.revenue::DECIMAL(34, 4)) OVER (PARTITION BY today.order_date) AS middle
    FROM days today JOIN days earlier ON today.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
), judged AS (
    SELECT order_date, amount, middle, median(abs(earlier_amount - middle)) AS deviation
    FROM baselines
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT order_date, amount::DOUBLE AS revenue, middle::DOUBLE AS expected, deviation::DOUBLE AS spread,
       CASE WHEN amount > middle + 5 * deviation THEN 'high'
            WHEN amount < middle - 5 * deviation THEN 'low'
            ELSE 'normal' END AS verdict
FROM judged
