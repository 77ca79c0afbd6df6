-- The ten users seen at the most polls, per server and week.
WITH presence AS (
    SELECT
        server_id,
        date_trunc('week', datetime)::DATE AS week_start,
        user_id,
        count(DISTINCT datetime) AS poll_count,
        count(DISTINCT datetime::DATE) AS active_days
    FROM voice_users
    GROUP BY ALL
)
SELECT
    server_id,
    week_start,
    row_number() OVER (
        PARTITION BY server_id, week_start ORDER BY poll_count DESC, user_id
    )::INT AS place,
    user_id,
    poll_count,
    active_days
FROM presence
QUALIFY place <= 10
