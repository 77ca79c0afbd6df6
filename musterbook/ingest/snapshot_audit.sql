-- Per feed and day of arrival, the records, and how many of them have each kind of fault.
WITH records AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(datetime, '\d\d-\d\d-\d{4} \d\d:\d\d')
            THEN try_strptime(datetime, '%d-%m-%Y %H:%M')
        END AS poll,
        json_type(CASE WHEN json_valid(channels_json) THEN channels_json END) AS payload_type,
        (feed, server_id) IN (SELECT (feed, server_id) FROM tracked_servers) AS is_tracked
    FROM server_polls
)
SELECT
    feed,
    landed_at::DATE AS landed_date,
    count(*) AS record_count,
    count(*) FILTER (poll IS NULL) AS bad_stamps,
    count(*) FILTER (landed_at > poll + INTERVAL 30 MINUTE) AS late_records,
    count(*) - count(DISTINCT (server_id, datetime)) AS repeated_records,
    count(*) FILTER (payload_type IS DISTINCT FROM 'ARRAY') AS failed_channel_lists,
    count(*) FILTER (NOT is_tracked) AS untracked_records
FROM records
GROUP BY ALL
