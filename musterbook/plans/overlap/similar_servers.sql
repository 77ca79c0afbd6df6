-- Pairs of servers whose people of all time have a Jaccard similarity of at least 0.1.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY server_id) AS size
    FROM (SELECT DISTINCT server_id, user_id FROM user_guild WHERE user_id <> '900000000000000009')
)
SELECT
    a.server_id AS server_a,
    b.server_id AS server_b,
    count(*) / (a.size + b.size - count(*)) AS approx_similarity
FROM sized AS a
JOIN sized AS b ON a.user_id = b.user_id AND a.server_id < b.server_id
GROUP BY a.server_id, b.server_id, a.size, b.size
HAVING approx_similarity >= 0.1
