-- When a user began or ceased to hold roles on both the default home server and another one.
WITH exports AS (
    SELECT DISTINCT server_id, datetime::DATE AS roster_date FROM user_guild
),
steps AS (
    SELECT *, lag(roster_date) OVER (PARTITION BY server_id ORDER BY roster_date) AS previous_date
    FROM exports
    WHERE server_id <> '700000000000000001'
        AND roster_date IN (SELECT roster_date FROM exports WHERE server_id = '700000000000000001')
    QUALIFY previous_date IS NOT NULL
),
holders AS (
    SELECT DISTINCT server_id, user_id, datetime::DATE AS listed_on
    FROM user_guild
    WHERE length(user_role_name) > 0 AND user_id <> '900000000000000009'
    QUALIFY bool_or(server_id = '700000000000000001') OVER (PARTITION BY user_id, datetime::DATE)
)
SELECT
    server_id,
    roster_date,
    user_id,
    CASE WHEN min(listed_on) = roster_date THEN 'began' ELSE 'ended' END AS change_type,
    previous_date
FROM steps
JOIN holders USING (server_id)
WHERE listed_on IN (roster_date, previous_date)
GROUP BY server_id, roster_date, user_id, previous_date
HAVING count(*) = 1
