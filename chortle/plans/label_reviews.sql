WITH voted AS (
  SELECT review_id, date, text, votes.funny AS score FROM reviews WHERE votes.funny <> 0
),
thr AS (
  SELECT COUNT(*) AS n, MIN(score) AS min_score, MAX(score) AS max_score,
         CAST(MIN(score) AS DOUBLE) + 0.75 * CAST(MAX(score) - MIN(score) AS DOUBLE) AS threshold
  FROM voted
),
labelled AS (
  SELECT v.review_id, v.text, v.score, CAST(v.score >= t.threshold AS INTEGER) AS label
  FROM voted v, thr t
)
SELECT review_id, text, score, label FROM labelled
