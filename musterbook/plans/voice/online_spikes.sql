-- Hours with at least 5 users and three times the mean of that hour on the seven days before.
WITH online AS (
    SELECT
        server_id,
        date_trunc('hour', datetime::TIMESTAMP) AS hour_start,
        count(DISTINCT user_id) AS online_users
    FROM voice_users
    GROUP BY ALL
),
baselines AS (
    SELECT server_id, hour_start + to_days(ahead::INT) AS hour_start, sum(online_users) AS total
    FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM online)
    GROUP BY ALL
),
openings AS (
    SELECT server_id, min(hour_start) AS first_hour FROM online GROUP BY ALL
)
SELECT server_id, hour_start, online_users, coalesce(total, 0) / 7 AS usual_users
FROM online
JOIN openings USING (server_id)
LEFT JOIN baselines USING (server_id, hour_start)
WHERE hour_start >= first_hour + INTERVAL 168 HOUR
    AND online_users >= 5
    AND 7 * online_users >= 3 * coalesce(total, 0)
