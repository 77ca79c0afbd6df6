-- Per date and faction, the default home server's role holders who hold roles on its servers too.
WITH holders AS (
    SELECT DISTINCT datetime::DATE AS roster_date, server_id, user_id
    FROM user_guild
    WHERE length(user_role_name) > 0 AND user_id <> '900000000000000009'
),
home AS (
    SELECT roster_date, user_id, count(*) OVER (PARTITION BY roster_date) AS everyone
    FROM holders
    WHERE server_id = '700000000000000001'
),
factions AS (
    SELECT server_id, faction
    FROM server_full_info
    QUALIFY season = max(season) OVER () AND faction IS NOT NULL
)
SELECT
    roster_date,
    faction,
    count(DISTINCT user_id) AS shared_holders,
    count(DISTINCT server_id) AS server_count,
    any_value(everyone) AS home_holders
FROM holders
JOIN home USING (roster_date, user_id)
JOIN factions USING (server_id)
WHERE server_id <> '700000000000000001'
GROUP BY ALL
