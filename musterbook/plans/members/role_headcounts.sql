-- The holders of each role in a server's latest load, and their share of its members.
WITH latest AS (
    SELECT * FROM user_guild QUALIFY datetime = max(datetime) OVER (PARTITION BY server_id)
),
totals AS (
    SELECT server_id, count(DISTINCT user_id) AS members FROM latest GROUP BY ALL
),
held AS (
    SELECT DISTINCT server_id, user_id, unnest(string_split(user_role_name, ', ')) AS role_name
    FROM latest
    WHERE user_id IS NOT NULL
)
SELECT server_id, role_name, count(*) AS holder_count, count(*) / any_value(members) AS member_share
FROM held
JOIN totals USING (server_id)
WHERE replace(role_name, ' ', '') <> ''
GROUP BY ALL
