-- Every account name and nickname of each user: when it was used, and on how many servers.
WITH names AS (
    SELECT *, 'user_name' AS name_kind, user_name AS name FROM user_guild
    UNION ALL
    SELECT *, 'user_display_name', user_display_name FROM user_guild
)
SELECT
    user_id,
    name_kind,
    name,
    min(datetime)::TIMESTAMP AS first_seen,
    max(datetime)::TIMESTAMP AS last_seen,
    count(DISTINCT server_id) AS server_count
FROM names
WHERE user_id IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
