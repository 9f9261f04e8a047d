-- Every version of an order once.
SELECT DISTINCT order_id, user_id, order_status, order_amount, created_at FROM order_increments
