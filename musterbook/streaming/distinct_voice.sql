-- Each distinct voice row once.
SELECT DISTINCT * REPLACE (datetime::TIMESTAMP AS datetime) FROM voice_users
