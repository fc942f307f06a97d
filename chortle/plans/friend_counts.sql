SELECT user_id, CAST(len(friends) AS INTEGER) AS friend_count FROM users
