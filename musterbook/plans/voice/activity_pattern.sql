-- Voice users and their polls per server, weekday (0 is Monday) and hour of day.
SELECT
    server_id,
    (isodow(datetime) - 1)::INT AS weekday_no,
    hour(datetime)::INT AS hour_of_day,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT (user_id, datetime)) AS user_polls
FROM voice_users
GROUP BY ALL
