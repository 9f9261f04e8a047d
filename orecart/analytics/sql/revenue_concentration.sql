-- Buyers in order of spend with running shares.
WITH buyers AS (
    SELECT user_id, sum(order_amount) AS spend
    FROM shop_orders
    WHERE upper(order_status) = 'COMPLETED' AND user_id IS NOT NULL
    GROUP BY ALL
    HAVING spend > 0
)
SELECT user_id, spend::DOUBLE AS lifetime_spend, row_number() OVER ranking AS spend_rank,
       spend_rank / count(*) OVER () AS buyer_share,
       sum(spend) OVER ranking::DOUBLE / sum(spend) OVER ()::DOUBLE AS revenue_share
FROM buyers
WINDOW ranking AS (ORDER BY spend DESC, user_id)
