-- The titles that users play while they sit in each server's voice channels.
SELECT
    server_id,
    title,
    count(DISTINCT user_id) AS player_count,
    count(DISTINCT (user_id, datetime)) AS player_polls
FROM (SELECT *, unnest(string_split(user_activity_name, ', ')) AS title FROM user_activity)
JOIN voice_users USING (user_id, datetime)
WHERE title <> ''
GROUP BY ALL
