-- Each server's listed members per day beside the last size that it reported that day.
WITH listed AS (
    SELECT server_id, datetime::DATE AS roster_date, count(DISTINCT user_id) AS roster_members
    FROM user_guild
    GROUP BY ALL
),
reported AS (
    SELECT server_id, datetime::DATE AS roster_date, member_count AS reported_members
    FROM server_info
    WHERE member_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY server_id, datetime::DATE ORDER BY datetime DESC, member_count DESC
    ) = 1
)
SELECT *, reported_members - roster_members AS unlisted_members
FROM listed
LEFT JOIN reported USING (server_id, roster_date)
