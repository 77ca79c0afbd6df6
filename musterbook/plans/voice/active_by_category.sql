-- Voice users and servers of the day before the default report date, per faction and language.
WITH this_season AS (
    SELECT * FROM server_full_info WHERE season = (SELECT max(season) FROM server_full_info)
),
categories AS (
    SELECT server_id, 'faction' AS category, faction AS category_value FROM this_season
    UNION ALL
    SELECT server_id, 'language', language FROM this_season
)
SELECT
    category,
    category_value,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT server_id) AS active_servers
FROM voice_users
JOIN categories USING (server_id)
WHERE datetime::DATE = DATE '2025-04-06' AND category_value IS NOT NULL
GROUP BY ALL
