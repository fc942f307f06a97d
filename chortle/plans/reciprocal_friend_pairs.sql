WITH e AS (SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM users)
SELECT a.user_id AS user_a, a.friend_id AS user_b FROM e a JOIN e b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
WHERE a.user_id < a.friend_id
