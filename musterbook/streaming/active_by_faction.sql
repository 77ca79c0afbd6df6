-- Each faction's distinct voice users in the 24 hours before every full hour.
WITH factions AS (
    SELECT server_id, faction
    FROM server_full_info
    QUALIFY season = max(season) OVER () AND faction IS NOT NULL
),
seen AS (
    SELECT DISTINCT faction, user_id, date_trunc('hour', datetime::TIMESTAMP) AS hour_start
    FROM voice_users
    JOIN factions USING (server_id)
)
SELECT faction, hour_start + to_hours(ahead) AS window_end, count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM seen)
GROUP BY ALL
