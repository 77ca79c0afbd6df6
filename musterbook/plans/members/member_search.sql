-- The members found by the default search text, dates and languages.
SELECT
    user_id,
    server_id,
    min(datetime)::TIMESTAMP AS first_match,
    max(datetime)::TIMESTAMP AS last_match,
    count(DISTINCT datetime::DATE) AS match_days
FROM user_guild
WHERE user_id IS NOT NULL
    AND datetime::DATE BETWEEN DATE '2025-03-24' AND DATE '2025-04-05'
    AND (contains(lower(user_name), 'зор') OR contains(lower(user_display_name), 'зор'))
    AND server_id IN (
        SELECT server_id
        FROM server_full_info
        WHERE season = (SELECT max(season) FROM server_full_info) AND language IN ('ru', 'en-US')
    )
GROUP BY ALL
