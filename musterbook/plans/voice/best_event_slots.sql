-- Each server's three weekly two-hour slots with the greatest summed turnout.
WITH attended AS (
    SELECT server_id, user_id, date_trunc('hour', datetime) AS starts_at FROM voice_users
    UNION
    SELECT server_id, user_id, date_trunc('hour', datetime) - INTERVAL 1 HOUR FROM voice_users
),
slots AS (
    SELECT
        server_id,
        (isodow(starts_at) - 1)::INT AS weekday_no,
        hour(starts_at)::INT AS start_hour,
        count(*) AS total_turnout
    FROM attended
    GROUP BY ALL
)
SELECT
    server_id,
    row_number() OVER (
        PARTITION BY server_id ORDER BY total_turnout DESC, weekday_no, start_hour
    )::INT AS place,
    weekday_no,
    start_hour,
    total_turnout
FROM slots
QUALIFY place <= 3
