-- Staged orders.
SELECT *, upper(order_status) AS clean_order_status, created_at::DATE AS order_date
FROM shop_orders
