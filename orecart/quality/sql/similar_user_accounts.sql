-- Matching accounts by brute force. DuckDB counts edits in bytes, so the code points of each pair of
-- addresses are first renumbered as single bytes.
WITH accounts AS (
    SELECT DISTINCT user_id, regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g') AS name,
           string_split(trim(lower(email), ' '), '') AS letters
    FROM shop_users
    WHERE trim(full_name, ' ') <> '' AND trim(email, ' ') <> ''
), compared AS (
    SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, list_distinct(a.letters || b.letters) AS alphabet,
           levenshtein(
               array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
               array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], '')
           ) AS distance
    FROM accounts a JOIN accounts b ON a.name = b.name AND a.user_id < b.user_id
)
SELECT user_id_a, user_id_b, min(distance) AS email_distance
FROM compared
WHERE distance <= 2
GROUP BY ALL
