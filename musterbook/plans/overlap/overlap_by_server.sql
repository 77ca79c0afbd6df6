-- Per faction server, the role holders shared with the default home server, by their voice there.
WITH holders AS (
    SELECT DISTINCT datetime::DATE AS listed_on, server_id, user_id
    FROM (SELECT * FROM user_guild QUALIFY datetime::DATE = max(datetime::DATE) OVER ())
    WHERE length(user_role_name) > 0 AND user_id <> '900000000000000009'
),
sides AS (
    SELECT server_id
    FROM server_full_info
    QUALIFY season = max(season) OVER () AND faction IS NOT NULL
),
shared AS (
    SELECT server_id, user_id, bool_or(datetime BETWEEN listed_on - 7 AND listed_on) AS in_week
    FROM holders
    SEMI JOIN sides USING (server_id)
    LEFT JOIN voice_users USING (server_id, user_id)
    WHERE server_id <> '700000000000000001'
        AND user_id IN (SELECT user_id FROM holders WHERE server_id = '700000000000000001')
    GROUP BY ALL
)
SELECT
    server_id,
    count(*) AS shared_holders,
    count(*) FILTER (in_week) AS heard_in_week,
    count(*) FILTER (NOT in_week) AS heard_outside_week,
    count(*) FILTER (in_week IS NULL) AS never_heard,
    (SELECT min(datetime)::DATE FROM voice_users WHERE server_id = shared.server_id)
        AS first_voice_date
FROM shared
GROUP BY server_id
