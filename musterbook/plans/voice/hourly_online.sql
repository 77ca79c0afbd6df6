-- Distinct voice users per server and clock hour.
SELECT
    server_id,
    date_trunc('hour', datetime::TIMESTAMP) AS hour_start,
    count(DISTINCT user_id) AS online_users
FROM voice_users
GROUP BY ALL
