-- Each server's voice users at every poll, as a share of the size last reported by then.
WITH online AS (
    SELECT server_id, datetime::TIMESTAMP AS datetime, count(DISTINCT user_id) AS online_users
    FROM voice_users
    GROUP BY ALL
),
sizes AS (
    SELECT server_id, datetime::TIMESTAMP AS size_at, max(member_count) AS member_count
    FROM server_info
    WHERE member_count IS NOT NULL
    GROUP BY ALL
)
SELECT
    online.*,
    member_count,
    size_at,
    CASE WHEN member_count > 0 THEN online_users / member_count END AS online_share
FROM online
ASOF LEFT JOIN sizes ON online.server_id = sizes.server_id AND datetime >= size_at
