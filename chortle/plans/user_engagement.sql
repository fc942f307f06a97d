SELECT user_id, fans, CAST(COALESCE(compliments['funny'], 0) AS BIGINT) AS funny FROM users
