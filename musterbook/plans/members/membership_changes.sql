-- The users who are on only one of two consecutive exports of a server.
WITH members AS (
    SELECT DISTINCT server_id, datetime::DATE AS listed_on, user_id FROM user_guild
),
steps AS (
    SELECT
        server_id,
        listed_on AS roster_date,
        lag(listed_on) OVER (PARTITION BY server_id ORDER BY listed_on) AS previous_date
    FROM (SELECT DISTINCT server_id, listed_on FROM members)
    QUALIFY previous_date IS NOT NULL
)
SELECT
    server_id,
    roster_date,
    user_id,
    CASE WHEN min(listed_on) = roster_date THEN 'joined' ELSE 'left' END AS change_type,
    previous_date
FROM steps
JOIN members USING (server_id)
WHERE listed_on IN (roster_date, previous_date) AND user_id IS NOT NULL
GROUP BY server_id, roster_date, user_id, previous_date
HAVING count(*) = 1
