SELECT CAST(len(friends) AS INTEGER) AS friend_count, COUNT(*) AS n_users FROM users GROUP BY ALL
