-- The daily voice summary, computed from the stored and the newly landed rows together.
WITH records AS (
    SELECT
        server_id,
        try_strptime(datetime, '%d-%m-%Y %H:%M') AS poll,
        voice_states,
        CASE WHEN json_valid(channels_json) THEN channels_json END AS payload
    FROM server_polls
    SEMI JOIN tracked_servers USING (feed, server_id)
    WHERE strftime(poll, '%d-%m-%Y %H:%M') = datetime
),
channels AS (
    SELECT *, unnest(json_extract(payload, '$[*]')) AS channel FROM records
),
states AS (
    SELECT *, unnest(voice_states) AS state
    FROM channels
    WHERE (channel -> 'type')::VARCHAR IN ('2', '2.0')
),
voice AS (
    SELECT server_id, datetime::TIMESTAMP AS poll, voice_id, user_id FROM voice_users
    UNION
    SELECT server_id, poll, state.channel_id, unnest(state.member_ids)
    FROM states
    WHERE state.channel_id = (channel ->> 'id')
),
counted AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY server_id, poll) AS online
    FROM voice
    WHERE user_id IS NOT NULL
)
SELECT
    server_id,
    poll::DATE AS voice_date,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT (user_id, poll)) AS user_polls,
    count(DISTINCT voice_id) AS channel_count,
    max(online) AS peak_users
FROM counted
GROUP BY ALL
