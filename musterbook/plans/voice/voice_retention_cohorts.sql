-- Of the users first heard on a server in one week, how many are there in each later week.
WITH seen AS (
    SELECT DISTINCT server_id, user_id, date_trunc('week', datetime)::DATE AS week_start
    FROM voice_users
),
cohorts AS (
    SELECT server_id, user_id, min(week_start) AS cohort_week FROM seen GROUP BY ALL
),
chances AS (
    SELECT
        *,
        unnest(range(((SELECT max(week_start) FROM seen) - cohort_week) // 7 + 1))::INT
            AS weeks_later
    FROM cohorts
)
SELECT
    chances.server_id,
    cohort_week,
    weeks_later,
    count(*) AS cohort_size,
    count(seen.user_id) AS retained_users
FROM chances
LEFT JOIN seen
    ON seen.server_id = chances.server_id
    AND seen.user_id = chances.user_id
    AND week_start = cohort_week + 7 * weeks_later
GROUP BY ALL
