-- Everything that each account reaches through shared addresses.
WITH RECURSIVE held AS (
    SELECT DISTINCT user_id, trim(lower(email), ' ') AS address
    FROM (SELECT user_id, email FROM shop_users UNION ALL SELECT user_id, email FROM user_snapshots)
    WHERE user_id IS NOT NULL
), linking AS (
    SELECT * FROM held WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY address) <= 20
), reached (user_id, other_id) AS (
    SELECT DISTINCT user_id, user_id FROM held
    UNION
    SELECT reached.user_id, b.user_id
    FROM reached JOIN linking a ON a.user_id = other_id JOIN linking b ON b.address = a.address
)
SELECT user_id, min(other_id) AS person_id, count(*) AS group_size
FROM reached
GROUP BY ALL
