-- The two default servers' voice users in every hour of the history.
WITH voice AS (
    SELECT *, date_trunc('hour', datetime::TIMESTAMP) AS hour_start FROM voice_users
),
clock AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM voice
)
SELECT
    hour_start,
    count(DISTINCT user_id) FILTER (server_id = '700000000000000001') AS first_online,
    count(DISTINCT user_id) FILTER (server_id = '700000000000000002') AS second_online
FROM clock
LEFT JOIN voice USING (hour_start)
GROUP BY ALL
