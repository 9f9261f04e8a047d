-- The orders that break a rule, with the rules they break.
SELECT *,
       concat_ws(
           ',',
           if(order_id IS NULL, 'null_order_id', NULL),
           if(count(order_id) OVER (PARTITION BY order_id) > 1, 'repeated_order_id', NULL),
           if(upper(order_status) NOT IN ('COMPLETED', 'CANCELLED', 'PENDING'), 'unaccepted_status', NULL),
           if(user_id IS NOT NULL AND NOT EXISTS (FROM shop_users u WHERE u.user_id = o.user_id), 'unknown_user', NULL)
       ) AS reasons
FROM shop_orders o
QUALIFY reasons <> ''
