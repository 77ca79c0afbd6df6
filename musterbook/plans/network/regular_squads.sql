-- Sets of three to five users that are within at least twenty gatherings of one server.
WITH RECURSIVE seats AS (
    SELECT DISTINCT server_id, voice_id, datetime, user_id FROM voice_users
),
occurrences AS (
    SELECT server_id, voice_id, datetime, [user_id] AS members FROM seats
    UNION ALL
    SELECT server_id, voice_id, datetime, list_append(members, user_id)
    FROM occurrences
    JOIN seats USING (server_id, voice_id, datetime)
    WHERE user_id > members[-1] AND len(members) < 5
    QUALIFY count(*) OVER (PARTITION BY server_id, members, user_id) >= 20
)
SELECT
    server_id,
    array_to_string(members, ',') AS member_ids,
    len(members)::INT AS squad_size,
    count(*) AS gatherings
FROM occurrences
WHERE len(members) >= 3
GROUP BY ALL
