-- Per server and day, the voice rows stored more than once, and users in two channels at once.
WITH voice AS (
    SELECT
        *,
        count(DISTINCT voice_id) OVER (PARTITION BY server_id, user_id, datetime) AS channels
    FROM voice_users
)
SELECT
    server_id,
    datetime::DATE AS voice_date,
    count(*) AS row_count,
    count(DISTINCT (datetime, user_id, voice_id)) AS sightings,
    row_count - sightings AS surplus_rows,
    count(DISTINCT (datetime, user_id)) FILTER (channels > 1) AS split_user_polls
FROM voice
GROUP BY server_id, voice_date
