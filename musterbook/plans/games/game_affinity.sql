-- Pairs of titles with at least three players in common, and their lift.
WITH played AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS players
    FROM (
        SELECT DISTINCT user_id, unnest(string_split(user_activity_name, ', ')) AS title
        FROM user_activity
    )
    WHERE title <> ''
)
SELECT
    a.title AS title_a,
    b.title AS title_b,
    count(*) AS shared_players,
    a.players AS players_a,
    b.players AS players_b,
    count(*) * (SELECT count(DISTINCT user_id) FROM played) / (a.players * b.players) AS lift
FROM played AS a
JOIN played AS b ON a.user_id = b.user_id AND a.title < b.title
GROUP BY a.title, b.title, a.players, b.players
HAVING shared_players >= 3
