-- Daily and trailing seven-day voice users on every date of a server's voice history.
WITH seen AS (
    SELECT DISTINCT server_id, user_id, datetime::DATE AS seen_on FROM voice_users
),
calendar AS (
    SELECT
        server_id,
        unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS voice_date
    FROM seen
    GROUP BY server_id
)
SELECT
    calendar.server_id,
    voice_date,
    count(DISTINCT user_id) FILTER (seen_on = voice_date) AS daily_users,
    count(DISTINCT user_id) AS weekly_users,
    daily_users / nullif(weekly_users, 0) AS stickiness
FROM calendar
LEFT JOIN seen
    ON seen.server_id = calendar.server_id AND seen_on BETWEEN voice_date - 6 AND voice_date
GROUP BY calendar.server_id, voice_date
