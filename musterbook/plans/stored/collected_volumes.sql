-- Rows and distinct stamps per table and day, between the default dates.
WITH stamps AS (
    SELECT 'voice_users' AS table_name, datetime FROM voice_users
    UNION ALL SELECT 'user_activity', datetime FROM user_activity
    UNION ALL SELECT 'server_info', datetime FROM server_info
    UNION ALL SELECT 'server_full_info', datetime FROM server_full_info
    UNION ALL SELECT 'user_guild', datetime FROM user_guild
),
runs AS (
    SELECT table_name, datetime, count(*) AS run_rows FROM stamps GROUP BY ALL
)
SELECT
    table_name,
    datetime::DATE AS snapshot_date,
    sum(run_rows)::BIGINT AS row_count,
    count(*) AS run_count
FROM runs
WHERE datetime::DATE BETWEEN DATE '2025-03-01' AND DATE '2025-04-06'
GROUP BY ALL
