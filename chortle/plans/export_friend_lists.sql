SELECT user_id, CAST(len(friends) AS INTEGER) AS friend_count,
       '"' || replace(user_id, '"', '""') || '",' || CAST(len(friends) AS VARCHAR) || ',' || CASE WHEN len(friends) = 0 THEN '""' ELSE array_to_string(list_transform(friends, lambda f: '"' || replace(f, '"', '""') || '"'), ',') END AS line
FROM users
