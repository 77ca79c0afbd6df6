-- Spark SQL. How many rows each table gained per day, and from how many polls or loads.
-- Parameters: first_date and last_date, both included.
WITH stamps AS (
    SELECT 'voice_users' AS table_name, snapshot_date, datetime FROM voice_users
    UNION ALL SELECT 'user_activity', snapshot_date, datetime FROM user_activity
    UNION ALL SELECT 'server_info', snapshot_date, datetime FROM server_info
    UNION ALL SELECT 'server_full_info', snapshot_date, datetime FROM server_full_info
    UNION ALL SELECT 'user_guild', snapshot_date, datetime FROM user_guild
)
SELECT table_name, snapshot_date, count(*) AS row_count, count(DISTINCT datetime) AS run_count
FROM stamps
-- The first condition skips date folders, and the second the row groups of a plain table.
WHERE snapshot_date BETWEEN :first_date AND :last_date
    AND datetime >= :first_date AND datetime < date_add(:last_date, 1)
GROUP BY ALL
