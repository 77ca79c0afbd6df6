-- Seasons in which a server's faction differs from the last one it had before.
WITH seasons AS (
    SELECT server_id, season, faction
    FROM server_full_info
    WHERE season IS NOT NULL AND faction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_id, season ORDER BY datetime DESC, faction) = 1
)
SELECT
    server_id,
    season,
    faction,
    lag(season) OVER history AS previous_season,
    lag(faction) OVER history AS previous_faction
FROM seasons
WINDOW history AS (PARTITION BY server_id ORDER BY season)
QUALIFY faction <> previous_faction
