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
),
ltok AS (SELECT label, regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[a-z0-9_]+') AS toks FROM labelled),
cc AS (SELECT label, COUNT(*) AS class_count FROM labelled GROUP BY label),
ntot AS (SELECT COUNT(*) AS n FROM labelled),
grid AS (SELECT l.label, v.idx, v.token FROM vocab v, (VALUES (0), (1)) l(label)),
fc AS (
  SELECT g.label, g.idx, COUNT(t.label) AS feature_count
  FROM grid g LEFT JOIN ltok t ON t.label = g.label AND list_contains(t.toks, g.token)
  GROUP BY g.label, g.idx
),
model AS (
  SELECT g.label, g.idx, g.token, CAST(COALESCE(cc.class_count, 0) AS BIGINT) AS class_count,
         CAST(fc.feature_count AS BIGINT) AS feature_count,
         CASE WHEN COALESCE(cc.class_count, 0) > 0 THEN ln(cc.class_count / ntot.n) END AS log_prior,
         ln((fc.feature_count + 1.0) / (COALESCE(cc.class_count, 0) + 2.0)) AS log_prob,
         ln(1.0 - (fc.feature_count + 1.0) / (COALESCE(cc.class_count, 0) + 2.0)) AS log_neg_prob
  FROM grid g JOIN fc ON fc.label = g.label AND fc.idx = g.idx
  LEFT JOIN cc ON cc.label = g.label, ntot
)
SELECT * FROM model
