-- Each server's latest size, voice audience, first highest peak and period with voice.
WITH servers AS (
    SELECT server_id FROM server_info UNION SELECT server_id FROM voice_users
),
latest AS (
    SELECT server_id, member_count
    FROM server_info
    WHERE member_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY datetime DESC, member_count DESC) = 1
),
audience AS (
    SELECT
        server_id,
        count(DISTINCT user_id) AS users,
        count(DISTINCT voice_id) AS channels,
        min(datetime)::DATE AS first_voice_date,
        max(datetime)::DATE AS last_voice_date
    FROM voice_users
    GROUP BY ALL
),
peaks AS (
    SELECT server_id, datetime, count(DISTINCT user_id) AS online
    FROM voice_users
    GROUP BY server_id, datetime
    QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY online DESC, datetime) = 1
)
SELECT
    server_id,
    member_count AS latest_size,
    coalesce(users, 0) AS user_count,
    coalesce(channels, 0) AS channel_count,
    coalesce(online, 0) AS peak_users,
    datetime::TIMESTAMP AS peak_at,
    first_voice_date,
    last_voice_date
FROM servers
LEFT JOIN latest USING (server_id)
LEFT JOIN audience USING (server_id)
LEFT JOIN peaks USING (server_id)
