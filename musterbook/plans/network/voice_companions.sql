-- The five users with whom each user shared a channel at the most polls.
WITH together AS (
    SELECT
        a.user_id,
        b.user_id AS companion_id,
        count(DISTINCT datetime) AS shared_polls,
        max(datetime)::TIMESTAMP AS last_together
    FROM voice_users AS a
    JOIN voice_users AS b USING (datetime, server_id, voice_id)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY shared_polls DESC, companion_id)::INT AS place,
    companion_id,
    shared_polls,
    last_together
FROM together
QUALIFY place <= 5
