-- Per server and day, the voice users, and those missing from the roster load in force then.
WITH listings AS (
    SELECT DISTINCT server_id, user_id, datetime AS load_at FROM user_guild
),
matched AS (
    SELECT voice_users.*, load_at
    FROM voice_users
    ASOF JOIN (SELECT DISTINCT server_id, load_at FROM listings) AS loads
        ON loads.server_id = voice_users.server_id AND datetime >= load_at
)
SELECT
    server_id,
    datetime::DATE AS voice_date,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (listings.load_at IS NULL) AS guest_count
FROM matched
LEFT JOIN listings USING (server_id, user_id, load_at)
GROUP BY ALL
