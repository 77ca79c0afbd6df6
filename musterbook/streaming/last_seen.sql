-- When each user was first in voice, and when and where last.
SELECT
    user_id,
    min(datetime::TIMESTAMP) OVER (PARTITION BY user_id) AS first_seen,
    datetime::TIMESTAMP AS last_seen,
    server_id,
    voice_id,
    voice_name
FROM voice_users
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY datetime DESC, server_id, voice_id, voice_name NULLS LAST
) = 1
