-- Role holders without voice on their server in the two weeks before the default report date.
WITH voice AS (
    SELECT server_id, user_id, max(datetime)::TIMESTAMP AS last_voice
    FROM voice_users
    WHERE datetime < TIMESTAMP '2025-04-07'
    GROUP BY ALL
),
latest AS (
    SELECT *
    FROM user_guild
    QUALIFY datetime::DATE = max(datetime::DATE) OVER (PARTITION BY server_id)
),
holders AS (
    SELECT DISTINCT server_id, user_id
    FROM latest
    WHERE user_id IS NOT NULL
        AND length(user_role_name) > 0
        AND server_id IN (SELECT server_id FROM voice)
)
SELECT
    server_id,
    user_id,
    last_voice,
    EXISTS (
        SELECT 1
        FROM voice AS other
        WHERE other.user_id = holders.user_id
            AND other.server_id <> holders.server_id
            AND other.last_voice >= TIMESTAMP '2025-03-24'
    ) AS active_elsewhere
FROM holders
LEFT JOIN voice USING (server_id, user_id)
WHERE last_voice IS NULL OR last_voice < TIMESTAMP '2025-03-24'
