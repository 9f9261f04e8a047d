-- Scores from each buyer's rank among all buyers.
WITH buyers AS (
    SELECT user_id, DATE '2026-08-05' - max(created_at)::DATE AS recency_days, count(*) AS frequency,
           coalesce(sum(order_amount), 0) AS total
    FROM shop_orders
    WHERE upper(order_status) = 'COMPLETED' AND user_id IS NOT NULL AND created_at < TIMESTAMP '2026-08-06'
    GROUP BY ALL
)
SELECT user_id, recency_days, frequency, total::DOUBLE AS monetary,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS m_score
FROM buyers
