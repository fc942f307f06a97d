WITH voted AS (
  SELECT review_id, date, text, votes.funny AS score FROM reviews WHERE votes.funny <> 0
)
SELECT review_id, text, score FROM voted
