-- The periods in which a member kept the same roles on a server.
WITH observations AS (
    SELECT server_id, user_id, datetime::TIMESTAMP AS seen_at, max(user_role_name) AS user_role_name
    FROM user_guild
    WHERE user_id IS NOT NULL AND user_role_name IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY server_id, user_id ORDER BY seen_at)
            - row_number() OVER (PARTITION BY server_id, user_id, user_role_name ORDER BY seen_at)
            AS island
    FROM observations
)
SELECT
    server_id,
    user_id,
    min(seen_at) AS valid_from,
    user_role_name,
    max(seen_at) AS last_seen,
    lead(min(seen_at)) OVER (PARTITION BY server_id, user_id ORDER BY min(seen_at)) AS valid_to
FROM islands
GROUP BY server_id, user_id, user_role_name, island
