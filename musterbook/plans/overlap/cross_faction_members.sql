-- Users who hold roles on the latest date with servers of several undisputed factions.
WITH factions AS (
    SELECT server_id, min(faction) AS faction
    FROM server_full_info
    WHERE season = (SELECT max(season) FROM server_full_info)
    GROUP BY server_id
    HAVING count(DISTINCT faction) = 1
)
SELECT
    user_id,
    count(DISTINCT faction) AS faction_count,
    count(DISTINCT server_id) AS server_count,
    string_agg(DISTINCT faction, ', ' ORDER BY faction) AS factions
FROM user_guild
JOIN factions USING (server_id)
WHERE datetime::DATE = (SELECT max(datetime)::DATE FROM user_guild)
    AND length(user_role_name) > 0
    AND user_id <> '900000000000000009'
GROUP BY user_id
HAVING faction_count >= 2
