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
),
freqs AS (
  SELECT token, COUNT(*) AS freq
  FROM (SELECT unnest(regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[a-z0-9_]+')) AS token FROM labelled WHERE label = 1)
  WHERE token NOT IN (SELECT word FROM stop_words)
  GROUP BY token
),
vocab AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY freq DESC, token) - 1 AS INTEGER) AS idx, token, CAST(freq AS BIGINT) AS freq
  FROM freqs QUALIFY idx < 50
)
SELECT idx, token, CAST(freq AS DOUBLE) AS freq_estimate FROM vocab
