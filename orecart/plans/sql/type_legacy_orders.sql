-- Old orders with proper types, and the columns whose values could not be kept.
WITH judged AS (
    SELECT *,
           abs(user_id) < 2 ** 53 AND user_id = floor(user_id) AS user_fits,
           abs(order_amount) < 1e16 AS amount_fits,
           make_timestamp(created_at // 1000 - (created_at % 1000 < 0)::BIGINT) AS moment
    FROM legacy_orders
)
SELECT order_id,
       if(user_fits, user_id, NULL)::BIGINT AS user_id,
       order_status,
       round(if(amount_fits, order_amount, NULL)::VARCHAR::DECIMAL(38, 21), 2)::DECIMAL(18, 2) AS order_amount,
       moment AS created_at,
       upper(order_status) AS clean_order_status,
       moment::DATE AS order_date,
       nullif(concat_ws(
           ',',
           if(NOT user_fits AND NOT isnan(judged.user_id), 'user_id', NULL),
           if(NOT amount_fits AND NOT isnan(judged.order_amount), 'order_amount', NULL)
       ), '') AS faults
FROM judged
