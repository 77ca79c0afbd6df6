-- What each date of the voice history holds.
SELECT
    datetime::DATE AS snapshot_date,
    count(*) AS row_count,
    count(*) - count(voice_name) AS unnamed_rows,
    count(DISTINCT server_id) AS server_count,
    count(DISTINCT user_id) AS user_count,
    min(datetime)::TIMESTAMP AS first_poll,
    max(datetime)::TIMESTAMP AS last_poll
FROM voice_users
GROUP BY ALL
