-- Distinct voice users per server in the hours that ended an hour or more before the last poll.
SELECT
    server_id,
    date_trunc('hour', datetime::TIMESTAMP) AS hour_start,
    count(DISTINCT user_id) AS online_users
FROM voice_users
WHERE hour_start + INTERVAL 2 HOUR <= (SELECT max(datetime) FROM voice_users)
GROUP BY ALL
