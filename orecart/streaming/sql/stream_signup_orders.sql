-- Orders in the 24 hours after a sign-up.
SELECT user_id, signup_date, order_id, order_amount, created_at,
       (epoch_us(created_at) - epoch_us(signup_date)) / 1e6 AS delay_seconds
FROM shop_users JOIN shop_orders USING (user_id)
WHERE created_at >= signup_date AND created_at < signup_date + INTERVAL 24 HOUR
