-- Daily voice users and their polls per server, per faction and overall.
WITH factions AS (
    SELECT server_id, faction
    FROM server_full_info
    WHERE season = (SELECT max(season) FROM server_full_info)
    QUALIFY row_number() OVER (
        PARTITION BY server_id ORDER BY datetime DESC, faction NULLS LAST
    ) = 1
),
voice AS (
    SELECT *, datetime::DATE AS voice_date FROM voice_users LEFT JOIN factions USING (server_id)
)
SELECT
    voice_date,
    CASE grouping(faction, server_id)
        WHEN 0 THEN 'server' WHEN 1 THEN 'faction' ELSE 'all'
    END AS rollup_level,
    faction,
    server_id,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT (user_id, datetime)) AS user_polls
FROM voice
GROUP BY voice_date, ROLLUP (faction, server_id)
