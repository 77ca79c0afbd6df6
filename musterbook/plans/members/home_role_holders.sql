-- The role-holding rows of the default home server's latest date, with its current name.
WITH home AS (
    SELECT * FROM user_guild WHERE server_id = '700000000000000001'
),
this_season AS (
    SELECT server_id, server_name
    FROM server_full_info
    WHERE season = (SELECT max(season) FROM server_full_info)
)
SELECT
    datetime::DATE AS roster_date,
    user_id,
    user_role_name,
    server_id,
    server_name,
    joined_at::TIMESTAMP AS joined_at
FROM home
LEFT JOIN this_season USING (server_id)
WHERE datetime::DATE = (SELECT max(datetime)::DATE FROM home)
    AND user_id <> '900000000000000009'
    AND length(user_role_name) > 0
