-- Flows of users who leave one server and join another at most seven days later.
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
),
changes AS (
    SELECT server_id, roster_date, user_id, min(listed_on) = roster_date AS is_join
    FROM steps
    JOIN members USING (server_id)
    WHERE listed_on IN (roster_date, previous_date)
    GROUP BY server_id, roster_date, user_id
    HAVING count(*) = 1
)
SELECT
    departure.server_id AS from_server,
    arrival.server_id AS to_server,
    count(DISTINCT user_id) AS mover_count,
    min(arrival.roster_date) AS first_move,
    max(arrival.roster_date) AS last_move
FROM changes AS departure
JOIN changes AS arrival USING (user_id)
WHERE arrival.is_join
    AND NOT departure.is_join
    AND arrival.server_id <> departure.server_id
    AND arrival.roster_date - departure.roster_date BETWEEN 0 AND 7
GROUP BY ALL
