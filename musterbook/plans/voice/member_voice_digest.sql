-- Each member's channels of yesterday by hour and of the last week by day, at the default date.
WITH lines AS (
    SELECT
        *,
        CASE WHEN datetime::DATE = DATE '2025-04-06'
            THEN strftime(datetime, '%Y-%m-%d %H:00:00: ') || voice_name
        END AS hour_line,
        strftime(datetime, '%Y-%m-%d: ') || voice_name AS day_line
    FROM voice_users
    WHERE datetime BETWEEN TIMESTAMP '2025-03-31' AND TIMESTAMP '2025-04-07'
)
SELECT
    user_id,
    server_id,
    string_agg(DISTINCT hour_line, chr(10) ORDER BY hour_line) AS hourly_digest,
    string_agg(DISTINCT day_line, chr(10) ORDER BY day_line) AS daily_digest,
    max(datetime)::DATE AS last_voice
FROM lines
GROUP BY ALL
