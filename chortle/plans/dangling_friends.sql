SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(friends) AS friend_id FROM users)
WHERE friend_id NOT IN (SELECT user_id FROM users)
