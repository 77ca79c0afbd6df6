-- Voice users and their polls per server and week from Monday.
SELECT
    server_id,
    date_trunc('week', datetime)::DATE AS week_start,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT (user_id, datetime)) AS user_polls
FROM voice_users
GROUP BY ALL
