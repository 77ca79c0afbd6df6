-- Consecutive polls of a server that lie more than 45 minutes apart.
WITH steps AS (
    SELECT
        server_id,
        poll AS gap_start,
        lead(poll) OVER (PARTITION BY server_id ORDER BY poll) AS gap_end
    FROM (SELECT DISTINCT server_id, datetime::TIMESTAMP AS poll FROM server_info)
)
SELECT *, date_sub('minute', gap_start, gap_end) AS gap_minutes
FROM steps
WHERE gap_end > gap_start + INTERVAL 45 MINUTE
