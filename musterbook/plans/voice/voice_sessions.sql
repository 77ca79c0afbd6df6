-- Runs of a user's sightings in one channel that are at most 45 minutes apart.
WITH sightings AS (
    SELECT DISTINCT user_id, server_id, voice_id, datetime::TIMESTAMP AS poll FROM voice_users
),
starts AS (
    SELECT *
    FROM sightings
    QUALIFY coalesce(
        poll - lag(poll) OVER (PARTITION BY user_id, server_id, voice_id ORDER BY poll)
            > INTERVAL 45 MINUTE,
        true
    )
)
SELECT
    user_id,
    server_id,
    voice_id,
    starts.poll AS first_poll,
    max(sightings.poll) AS last_poll,
    count(*) AS poll_count
FROM sightings
ASOF JOIN starts USING (user_id, server_id, voice_id, poll)
GROUP BY ALL
