-- Voice figures of three tabs: servers by language, the home server's channels, found members.
WITH voice AS (
    SELECT * FROM voice_users WHERE datetime::DATE BETWEEN '2025-03-24' AND '2025-04-05'
),
chosen AS (
    SELECT server_id FROM server_full_info
    WHERE season = (SELECT max(season) FROM server_full_info) AND language IN ('ru', 'en-US')
),
found AS (
    SELECT user_id FROM user_guild
    WHERE datetime::DATE BETWEEN '2025-03-24' AND '2025-04-05' AND server_id IN (FROM chosen)
        AND (contains(lower(user_name), 'зор') OR contains(lower(user_display_name), 'зор'))
),
items AS (
    SELECT 'servers' AS tab, server_id AS item_id, * FROM voice WHERE server_id IN (FROM chosen)
    UNION ALL SELECT 'server', voice_id, * FROM voice WHERE server_id = '700000000000000001'
    UNION ALL SELECT 'member', user_id, * FROM voice WHERE user_id IN (FROM found)
),
with_totals AS (
    FROM items
    UNION ALL BY NAME SELECT * EXCLUDE (item_id) FROM items
    UNION ALL BY NAME SELECT unnest(['servers', 'server', 'member']) AS tab
),
counted AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY tab, item_id, datetime) AS users
    FROM with_totals
)
SELECT tab, item_id, count(DISTINCT user_id) AS user_count,
       count(DISTINCT server_id) AS server_count, count(DISTINCT voice_id) AS channel_count,
       count(DISTINCT (user_id, datetime)) FILTER (user_id IS NOT NULL) AS user_polls,
       max(users) AS peak_users, min(datetime)::TIMESTAMP AS first_voice,
       max(datetime)::TIMESTAMP AS last_voice
FROM counted
GROUP BY ALL
