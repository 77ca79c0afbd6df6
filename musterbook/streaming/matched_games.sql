-- Each distinct match of a voice row and a game row of the same user and poll.
SELECT DISTINCT datetime::TIMESTAMP AS datetime, user_id, server_id, voice_id, user_activity_name
FROM voice_users
JOIN user_activity USING (datetime, user_id)
