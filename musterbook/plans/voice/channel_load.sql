-- Each channel's newest name, and its peak and mean occupancy over the polls that found anyone.
WITH polls AS (
    SELECT
        server_id,
        voice_id,
        datetime,
        min(voice_name) AS name_then,
        count(DISTINCT user_id) AS occupants
    FROM voice_users
    GROUP BY ALL
)
SELECT
    server_id,
    voice_id,
    first(name_then ORDER BY datetime DESC) FILTER (name_then IS NOT NULL) AS voice_name,
    count(*) AS occupied_polls,
    max(occupants) AS peak_occupants,
    avg(occupants) AS mean_occupants
FROM polls
GROUP BY ALL
