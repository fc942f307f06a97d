SELECT user_id, CASE WHEN len(friends) = 0 THEN '""' ELSE array_to_string(list_transform(friends, lambda f: '"' || replace(f, '"', '""') || '"'), ',') END AS friends_csv FROM users
