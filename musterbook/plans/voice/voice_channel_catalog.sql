-- Every voice channel in the landed channel lists, with how often it was listed and in use.
WITH records AS (
    SELECT
        server_id,
        try_strptime(datetime, '%d-%m-%Y %H:%M') AS poll,
        voice_states,
        CASE WHEN json_valid(channels_json) THEN channels_json END AS payload
    FROM server_polls
    WHERE regexp_full_match(datetime, '\d\d-\d\d-\d{4} \d\d:\d\d')
),
elements AS (
    SELECT *, unnest(json_extract(payload, '$[*]')) AS channel FROM records
),
listings AS (
    SELECT server_id, poll, voice_states, channel ->> 'id' AS voice_id, channel ->> 'name' AS name
    FROM elements
    WHERE poll IS NOT NULL AND (channel -> 'type')::VARCHAR IN ('2', '2.0')
)
SELECT
    server_id,
    voice_id,
    first(name ORDER BY poll DESC, name) FILTER (name IS NOT NULL) AS voice_name,
    max(poll) AS last_listed,
    count(DISTINCT poll) AS listed_polls,
    count(DISTINCT poll) FILTER (
        list_contains([s.channel_id FOR s IN voice_states IF len(s.member_ids) > 0], voice_id)
    ) AS occupied_polls
FROM listings
WHERE voice_id IS NOT NULL
GROUP BY ALL
