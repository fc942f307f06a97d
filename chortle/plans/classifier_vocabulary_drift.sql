WITH voted AS (SELECT year(date) AS year, text, votes.funny AS score FROM reviews WHERE votes.funny <> 0 AND date IS NOT NULL),
limits AS (SELECT year, MIN(score) + 0.75 * (MAX(score) - MIN(score)) AS threshold FROM voted GROUP BY year),
tokens AS (
  SELECT year, unnest(regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '[a-z0-9_]+')) AS token
  FROM voted JOIN limits USING (year) WHERE score >= threshold
),
vocab AS (
  SELECT year, token FROM tokens WHERE token NOT IN (SELECT word FROM stop_words) GROUP BY year, token
  QUALIFY ROW_NUMBER() OVER (PARTITION BY year ORDER BY COUNT(*) DESC, token) <= 50
),
years AS (SELECT year, COUNT(*) AS n, LAG(year) OVER (ORDER BY year) AS prev_year, LAG(COUNT(*)) OVER (ORDER BY year) AS prev_n FROM vocab GROUP BY year),
shared AS (
  SELECT y.year, COUNT(b.token) AS n_shared
  FROM years y JOIN vocab a ON a.year = y.year LEFT JOIN vocab b ON b.year = y.prev_year AND b.token = a.token GROUP BY y.year
)
SELECT year, prev_year, CAST(n AS INTEGER) AS n_tokens, CAST(prev_n AS INTEGER) AS prev_n_tokens, CAST(n_shared AS INTEGER) AS n_shared,
       n_shared / (n + prev_n - n_shared) AS overlap
FROM years JOIN shared USING (year) WHERE prev_year IS NOT NULL
