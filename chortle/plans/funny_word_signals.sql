WITH rows_ AS (
  SELECT ROW_NUMBER() OVER () AS id, votes.funny AS y,
         regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[a-z0-9_]+') AS tokens
  FROM reviews WHERE votes.funny IS NOT NULL
),
of_all AS (SELECT COUNT(*) AS n, AVG(y) AS mean, VAR_POP(y) AS var, MIN(y) = MAX(y) AS flat FROM rows_),
words AS (SELECT DISTINCT id, y, unnest(tokens) AS token FROM rows_),
per_word AS (
  SELECT token, COUNT(*) AS n_reviews, AVG(y) AS mean_funny FROM words
  WHERE token NOT IN (SELECT word FROM stop_words) GROUP BY token
)
-- The covariance of a 0/1 column and the votes is p * (mean with the word - mean of all).
SELECT token, n_reviews, mean_funny,
       CASE WHEN flat OR n_reviews = n THEN 0.0
            ELSE ROUND((n_reviews / n) * (mean_funny - mean) / SQRT((n_reviews / n) * (1 - n_reviews / n) * var), 6) + 0.0 END AS r
FROM per_word, of_all
