-- The keys that occur more than once. Wrapping a value in a list makes null count as a value.
SELECT 'users' AS table_name, user_id AS key_value, count(*) AS row_count,
       count(DISTINCT (full_name, email, signup_date)) AS distinct_rows,
       concat_ws(
           ',',
           if(count(DISTINCT [full_name]) > 1, 'full_name', NULL),
           if(count(DISTINCT [email]) > 1, 'email', NULL),
           if(count(DISTINCT [signup_date]) > 1, 'signup_date', NULL)
       ) AS differing_columns
FROM shop_users
GROUP BY user_id
HAVING count(user_id) > 1
UNION ALL
SELECT 'orders' AS table_name, order_id AS key_value, count(*) AS row_count,
       count(DISTINCT (user_id, order_status, order_amount, created_at)) AS distinct_rows,
       concat_ws(
           ',',
           if(count(DISTINCT [user_id]) > 1, 'user_id', NULL),
           if(count(DISTINCT [order_status]) > 1, 'order_status', NULL),
           if(count(DISTINCT [order_amount]) > 1, 'order_amount', NULL),
           if(count(DISTINCT [created_at]) > 1, 'created_at', NULL)
       ) AS differing_columns
FROM shop_orders
GROUP BY order_id
HAVING count(order_id) > 1
