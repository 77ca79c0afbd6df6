-- Each user's titles, with the polls at which they played them, the first and the last.
SELECT
    user_id,
    title,
    count(DISTINCT datetime) AS poll_count,
    min(datetime)::TIMESTAMP AS first_played,
    max(datetime)::TIMESTAMP AS last_played
FROM (SELECT *, unnest(string_split(user_activity_name, ', ')) AS title FROM user_activity)
WHERE title <> ''
GROUP BY ALL
