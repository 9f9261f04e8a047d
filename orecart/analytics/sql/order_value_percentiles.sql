-- Percentiles by sorting every period's amounts.
WITH amounts AS (
    SELECT unnest([strftime(created_at, '%Y-%m'), 'all']) AS period, order_amount
    FROM shop_orders
    WHERE upper(order_status) = 'COMPLETED' AND order_amount IS NOT NULL
), periods AS (
    SELECT period, count(*) AS n, list(order_amount ORDER BY order_amount) AS sorted
    FROM amounts
    WHERE period IS NOT NULL
    GROUP BY ALL
)
SELECT period, n AS order_rows,
       sorted[(n * 25 + 99) // 100] AS p25,
       sorted[(n * 50 + 99) // 100] AS p50,
       sorted[(n * 75 + 99) // 100] AS p75,
       sorted[(n * 95 + 99) // 100] AS p95,
       sorted[(n * 99 + 99) // 100] AS p99
FROM periods
