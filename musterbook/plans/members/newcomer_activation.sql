-- Per server and week, how many of those who joined came to voice in their first seven days.
WITH voice AS (
    SELECT DISTINCT server_id, user_id, datetime::DATE AS heard_on FROM voice_users
),
recorded AS (
    SELECT server_id, min(heard_on) AS first_day, max(heard_on) AS last_day FROM voice GROUP BY ALL
),
arrivals AS (
    SELECT DISTINCT server_id, user_id, joined_at::DATE AS joined_on
    FROM user_guild
    JOIN recorded USING (server_id)
    WHERE user_id IS NOT NULL AND joined_at::DATE BETWEEN first_day AND last_day - 6
),
waits AS (
    SELECT arrivals.*, min(heard_on - joined_on) AS days_to_voice
    FROM arrivals
    LEFT JOIN voice
        ON voice.server_id = arrivals.server_id
        AND voice.user_id = arrivals.user_id
        AND heard_on BETWEEN joined_on AND joined_on + 6
    GROUP BY ALL
)
SELECT
    server_id,
    date_trunc('week', joined_on)::DATE AS week_start,
    count(*) AS joinings,
    count(days_to_voice) AS activated,
    avg(days_to_voice) AS mean_days_to_voice
FROM waits
GROUP BY ALL
