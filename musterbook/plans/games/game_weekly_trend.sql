-- Each title's players per week, the new ones among them, and the change on the week before.
WITH plays AS (
    SELECT DISTINCT
        user_id,
        date_trunc('week', datetime)::DATE AS week_start,
        unnest(string_split(user_activity_name, ', ')) AS title
    FROM user_activity
),
weekly AS (
    SELECT
        title,
        week_start,
        count(*) AS player_count,
        count(*) FILTER (week_start = first_week) AS new_players
    FROM (SELECT *, min(week_start) OVER (PARTITION BY user_id, title) AS first_week FROM plays)
    WHERE title <> ''
    GROUP BY ALL
)
SELECT
    weekly.*,
    CASE WHEN weekly.week_start > (SELECT min(week_start) FROM plays)
        THEN weekly.player_count - coalesce(earlier.player_count, 0)
    END AS player_change
FROM weekly
LEFT JOIN weekly AS earlier
    ON earlier.title = weekly.title AND earlier.week_start = weekly.week_start - 7
