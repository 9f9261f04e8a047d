-- Staged orders with one row per id. Nulls sort last.
SELECT *, upper(order_status) AS clean_order_status, created_at::DATE AS order_date,
       if(order_id IS NULL, 1, count(*) OVER (PARTITION BY order_id)) AS source_rows
FROM shop_orders
QUALIFY order_id IS NULL OR row_number() OVER (
    PARTITION BY order_id ORDER BY created_at DESC, user_id DESC, order_status DESC, order_amount DESC
) = 1
