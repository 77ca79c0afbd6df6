-- Each user's newest name, number of current servers, and voice history.
WITH listed AS (
    SELECT
        user_id,
        first(user_name ORDER BY datetime DESC, server_id, user_name NULLS LAST) AS user_name,
        count(DISTINCT server_id) FILTER (
            datetime::DATE = (SELECT max(datetime)::DATE FROM user_guild)
        ) AS servers
    FROM user_guild
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
heard AS (
    SELECT
        user_id,
        count(DISTINCT server_id) AS servers,
        count(DISTINCT datetime) AS polls,
        min(datetime)::TIMESTAMP AS first_voice,
        max(datetime)::TIMESTAMP AS last_voice
    FROM voice_users
    GROUP BY user_id
)
SELECT
    user_id,
    user_name,
    coalesce(listed.servers, 0) AS current_servers,
    coalesce(heard.servers, 0) AS voice_servers,
    coalesce(polls, 0) AS voice_polls,
    first_voice,
    last_voice
FROM listed
FULL JOIN heard USING (user_id)
