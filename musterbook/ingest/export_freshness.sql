-- How regular and how recent each server's member exports are.
SELECT
    server_id,
    min(datetime)::DATE AS first_export,
    max(datetime)::DATE AS last_export,
    count(DISTINCT datetime::DATE) AS export_days,
    max(last_export) OVER () - first_export + 1 - export_days AS missed_days,
    (max(last_export) OVER () - last_export)::INT AS days_behind
FROM user_guild
GROUP BY server_id
