-- Each member's profile, computed from the whole roster history at once.
WITH newest AS (
    SELECT user_id, user_name, avatar
    FROM user_guild
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY datetime DESC, server_id, user_name NULLS LAST, avatar NULLS LAST
    ) = 1
),
ever AS (
    SELECT
        user_id,
        string_agg(DISTINCT user_display_name, ', ' ORDER BY user_display_name) AS display_names,
        min(datetime)::TIMESTAMP AS first_seen,
        max(datetime)::TIMESTAMP AS last_seen
    FROM user_guild
    GROUP BY user_id
)
SELECT * FROM newest JOIN ever USING (user_id)
