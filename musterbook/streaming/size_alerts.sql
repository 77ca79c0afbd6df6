-- Polls at which a server's size moved by at least ten members and five percent.
WITH sizes AS (
    SELECT server_id, datetime::TIMESTAMP AS datetime, max(member_count) AS member_count
    FROM server_info
    WHERE member_count IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lag(datetime) OVER history AS previous_at,
    lag(member_count) OVER history AS previous_count,
    member_count - previous_count AS size_change
FROM sizes
WINDOW history AS (PARTITION BY server_id ORDER BY datetime)
QUALIFY abs(size_change) >= 10 AND 20 * abs(size_change) >= previous_count
