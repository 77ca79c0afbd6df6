-- The servers, channels and members ever seen in voice, on rosters, and in either.
WITH either AS (
    SELECT server_id, user_id FROM voice_users UNION SELECT server_id, user_id FROM user_guild
)
SELECT
    (SELECT count(DISTINCT server_id) FROM voice_users) AS voice_servers,
    (SELECT count(DISTINCT voice_id) FROM voice_users) AS voice_channels,
    (SELECT count(DISTINCT user_id) FROM voice_users) AS voice_members,
    (SELECT count(DISTINCT server_id) FROM user_guild) AS roster_servers,
    (SELECT count(DISTINCT user_id) FROM user_guild) AS roster_members,
    (SELECT count(DISTINCT server_id) FROM either) AS all_servers,
    (SELECT count(DISTINCT user_id) FROM either) AS all_members
