-- The twenty titles with the most distinct players.
WITH totals AS (
    SELECT
        title,
        count(DISTINCT user_id) AS player_count,
        count(DISTINCT (user_id, datetime)) AS player_polls
    FROM (SELECT *, unnest(string_split(user_activity_name, ', ')) AS title FROM user_activity)
    WHERE title <> ''
    GROUP BY title
)
SELECT row_number() OVER (ORDER BY player_count DESC, title)::INT AS place, *
FROM totals
QUALIFY place <= 20
