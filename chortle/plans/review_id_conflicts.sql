WITH d AS (SELECT review_id, COUNT(*) AS c FROM reviews GROUP BY ALL)
SELECT review_id, CAST(SUM(c) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct FROM (
  SELECT review_id, user_id, business_id, type, date, stars, text, votes, COUNT(*) AS c
  FROM reviews GROUP BY review_id, user_id, business_id, type, date, stars, text, votes
) GROUP BY review_id HAVING COUNT(*) >= 2
