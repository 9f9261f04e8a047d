-- Every loaded row, staged.
SELECT order_id, user_id, order_status, order_amount, created_at,
       upper(order_status) AS clean_order_status, created_at::DATE AS order_date, snapshot_date
FROM order_increments
