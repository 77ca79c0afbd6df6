-- Moves between two channels of a server within 45 minutes.
WITH seats AS (
    SELECT server_id, user_id, datetime, min(voice_id) AS voice_id FROM voice_users GROUP BY ALL
),
moves AS (
    SELECT server_id, user_id, voice_id AS from_voice_id, lead(voice_id) OVER stay AS to_voice_id
    FROM seats
    WINDOW stay AS (PARTITION BY server_id, user_id ORDER BY datetime)
    QUALIFY lead(datetime) OVER stay <= datetime + INTERVAL 45 MINUTE AND voice_id <> to_voice_id
)
SELECT
    server_id,
    from_voice_id,
    to_voice_id,
    count(*) AS move_count,
    count(DISTINCT user_id) AS mover_count
FROM moves
GROUP BY ALL
