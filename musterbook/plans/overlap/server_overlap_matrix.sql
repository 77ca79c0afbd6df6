-- Every pair of servers that share a role holder on the latest date.
WITH holders AS (
    SELECT DISTINCT server_id, user_id
    FROM user_guild
    WHERE datetime::DATE = (SELECT max(datetime)::DATE FROM user_guild)
        AND length(user_role_name) > 0
        AND user_id <> '900000000000000009'
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY server_id) AS size FROM holders
)
SELECT
    a.server_id AS server_a,
    b.server_id AS server_b,
    count(*) AS shared_holders,
    a.size AS holders_a,
    b.size AS holders_b,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized AS a
JOIN sized AS b ON a.user_id = b.user_id AND a.server_id < b.server_id
GROUP BY a.server_id, b.server_id, a.size, b.size
