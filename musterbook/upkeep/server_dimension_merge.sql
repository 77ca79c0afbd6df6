-- This season's server list with the newest polled details merged in.
WITH listed AS (
    SELECT *
    FROM server_full_info
    WHERE season = (SELECT max(season) FROM server_full_info)
    QUALIFY row_number() OVER (
        PARTITION BY server_id
        ORDER BY
            datetime DESC, server_name, language, created_at, vanity_url, owner_id, faction,
            clan_name
    ) = 1
),
polled AS (
    SELECT *, try_strptime(datetime, '%d-%m-%Y %H:%M') AS poll
    FROM server_polls
    WHERE strftime(poll, '%d-%m-%Y %H:%M') = datetime
    QUALIFY row_number() OVER (
        PARTITION BY server_id
        ORDER BY poll DESC, landed_at DESC, server_name, locale, created_at, vanity_url, owner_id
    ) = 1
)
SELECT
    server_id,
    if(poll IS NULL, listed.server_name, polled.server_name) AS server_name,
    if(poll IS NULL, listed.language, polled.locale) AS language,
    if(poll IS NULL, listed.created_at, polled.created_at)::TIMESTAMP AS created_at,
    if(poll IS NULL, listed.vanity_url, polled.vanity_url) AS vanity_url,
    if(poll IS NULL, listed.owner_id, polled.owner_id) AS owner_id,
    (SELECT max(season) FROM server_full_info) AS season,
    faction,
    clan_name,
    CASE
        WHEN listed.datetime IS NULL THEN 'inserted'
        WHEN poll IS NULL THEN 'unchanged'
        WHEN listed.server_name IS DISTINCT FROM polled.server_name
            OR listed.language IS DISTINCT FROM polled.locale
            OR listed.created_at IS DISTINCT FROM polled.created_at
            OR listed.vanity_url IS DISTINCT FROM polled.vanity_url
            OR listed.owner_id IS DISTINCT FROM polled.owner_id THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM listed
FULL JOIN polled USING (server_id)
