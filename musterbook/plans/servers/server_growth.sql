-- Each server's closing size per day, and its change since the last day that has one.
WITH closing AS (
    SELECT server_id, datetime::DATE AS size_date, member_count AS closing_size
    FROM server_info
    WHERE member_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY server_id, datetime::DATE ORDER BY datetime DESC, member_count DESC
    ) = 1
)
SELECT
    *,
    lag(size_date) OVER history AS previous_date,
    closing_size - lag(closing_size) OVER history AS size_change
FROM closing
WINDOW history AS (PARTITION BY server_id ORDER BY size_date)
