-- The published form of a view or table named overlap_report.
WITH sheet AS (
    SELECT * REPLACE (
        coalesce(datetime_s2_role::VARCHAR, 'None') AS datetime_s2_role,
        coalesce(server1_joined_at::VARCHAR, 'None') AS server1_joined_at,
        coalesce(server2_joined_at::VARCHAR, 'None') AS server2_joined_at,
        coalesce(min_date_info_server2_at::VARCHAR, 'None') AS min_date_info_server2_at,
        coalesce(last_voice::VARCHAR, 'None') AS last_voice
    )
    FROM overlap_report
),
numbered AS (
    SELECT
        row_number() OVER (
            ORDER BY
                count_common_server DESC, server2_name, voice_yesterday_hour_utc,
                voice_last_7_days_utc, user_name, user_id, server2_server_id, datetime_s2_role,
                server1_roles, server2_roles, server1_joined_at, server2_joined_at, faction,
                min_date_info_server2_at, clan_name, server_language, last_voice, avatar
        ) AS row_no,
        *
    FROM sheet
)
SELECT
    * REPLACE (
        nullif(server2_name, '') AS server2_name,
        nullif(faction, '') AS faction,
        nullif(clan_name, '') AS clan_name,
        nullif(server_language, '') AS server_language,
        nullif(user_id, '') AS user_id,
        nullif(server2_server_id, '') AS server2_server_id,
        nullif(avatar, '') AS avatar
    ),
    (SELECT strftime(max(datetime), '%Y-%m-%d %H:%M') FROM user_guild) AS run_label
FROM numbered
