-- The server details in every poll record with a readable stamp.
SELECT
    try_strptime(polls.datetime, '%d-%m-%Y %H:%M') AS datetime,
    server_id,
    server_name,
    locale AS language,
    created_at::TIMESTAMP AS created_at,
    vanity_url,
    owner_id
FROM server_polls AS polls
WHERE strftime(try_strptime(polls.datetime, '%d-%m-%Y %H:%M'), '%d-%m-%Y %H:%M') = polls.datetime
