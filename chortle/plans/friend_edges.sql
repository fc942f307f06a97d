WITH e AS (SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM users)
SELECT e.user_id, e.friend_id, e.friend_id IN (SELECT user_id FROM users) AS known
FROM e WHERE e.friend_id <> e.user_id
