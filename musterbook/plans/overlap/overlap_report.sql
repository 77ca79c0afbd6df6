-- The overlap report for the default home server, with each cell looked up row by row.
WITH holders AS (
    SELECT DISTINCT
        datetime::DATE AS listed_on, server_id, user_id, user_role_name AS roles, joined_at
    FROM (SELECT * FROM user_guild QUALIFY datetime::DATE = max(datetime::DATE) OVER ())
    WHERE length(user_role_name) > 0 AND user_id NOT IN ('900000000000000009')
),
sides AS (
    SELECT DISTINCT server_id, server_name, faction, clan_name, language
    FROM server_full_info
    QUALIFY season = max(season) OVER () AND faction IS NOT NULL
),
sightings AS (
    SELECT server_id, user_id, list({'at': datetime::TIMESTAMP, 'channel': voice_name}) AS seen
    FROM voice_users
    GROUP BY ALL
),
pairs AS (
    SELECT
        away.*,
        sides.* EXCLUDE (server_id),
        home.roles AS home_roles,
        home.joined_at AS home_joined_at,
        [s FOR s IN seen IF s.at::DATE = away.listed_on - 1] AS yesterday,
        CASE WHEN away.roles <> ' ' THEN seen END AS ever,
        [s FOR s IN ever IF s.at BETWEEN away.listed_on - 7 AND away.listed_on] AS last_week
    FROM holders AS home
    JOIN holders AS away ON away.user_id = home.user_id AND away.server_id <> home.server_id
    JOIN sides ON sides.server_id = away.server_id
    LEFT JOIN sightings ON sightings.server_id = away.server_id AND sightings.user_id = away.user_id
    WHERE home.server_id = '700000000000000001'
),
people AS (
    SELECT
        user_id,
        first(
            {'name': user_name, 'avatar': avatar}
            ORDER BY datetime DESC, server_id, user_name NULLS LAST, avatar NULLS LAST
        ) AS newest,
        list_sort(list_distinct(list(user_display_name))) AS nicknames
    FROM user_guild
    GROUP BY user_id
)
SELECT DISTINCT
    ifnull(newest.name, ' ') || chr(10) || ifnull(list_aggr(nicknames, 'string_agg', ', '), ' ')
        AS user_name,
    listed_on AS datetime_s2_role,
    home_roles AS server1_roles,
    roles AS server2_roles,
    server_name AS server2_name,
    home_joined_at::DATE AS server1_joined_at,
    joined_at::DATE AS server2_joined_at,
    ([strftime(s.at, '%Y-%m-%d %H:00:00: ') || s.channel FOR s IN yesterday])
        .list_distinct().list_sort().list_aggr('string_agg', chr(10)) AS voice_yesterday_hour_utc,
    ([strftime(s.at, '%Y-%m-%d: ') || s.channel FOR s IN last_week])
        .list_distinct().list_sort().list_aggr('string_agg', chr(10)) AS voice_last_7_days_utc,
    faction,
    (SELECT min(datetime)::DATE FROM voice_users WHERE server_id = pairs.server_id)
        AS min_date_info_server2_at,
    clan_name,
    language AS server_language,
    user_id,
    server_id AS server2_server_id,
    list_max([s.at FOR s IN last_week])::DATE AS last_voice,
    count(server_name) OVER (PARTITION BY server_name) AS count_common_server,
    newest.avatar AS avatar
FROM pairs
JOIN people USING (user_id)
WHERE ever IS NULL OR len(last_week) > 0
