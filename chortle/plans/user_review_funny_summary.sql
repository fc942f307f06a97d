WITH a AS (
  SELECT user_id, COUNT(*) AS n_reviews, CAST(SUM(COALESCE(votes.funny, 0)) AS BIGINT) AS funny_votes
  FROM reviews GROUP BY user_id
), u AS (SELECT user_id, fans, CAST(COALESCE(compliments['funny'], 0) AS BIGINT) AS funny FROM users)
SELECT a.user_id, a.n_reviews, a.funny_votes, u.fans, u.funny FROM a LEFT JOIN u ON u.user_id = a.user_id
