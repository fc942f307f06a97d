WITH totals AS (
  SELECT term, CAST(SUM(match_count) AS BIGINT) AS total
  FROM ngram_counts WHERE year > 1980 GROUP BY term
),
top AS (
  SELECT term, total, CAST(ROW_NUMBER() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank
  FROM totals QUALIFY rank <= 500
),
pts AS (
  SELECT term, year, CAST(match_count AS DOUBLE) AS c
  FROM ngram_counts WHERE year > 1980 AND term IN (SELECT term FROM top)
),
pairs AS (SELECT a.term AS term_a, b.term AS term_b FROM top a JOIN top b ON a.term > b.term),
aligned AS (
  SELECT p.term_a, p.term_b, x.c AS x, y.c AS y
  FROM pairs p JOIN pts x ON x.term = p.term_a JOIN pts y ON y.term = p.term_b AND y.year = x.year
),
stats AS (
  SELECT term_a, term_b, COUNT(*) AS n, COVAR_POP(x, y) AS cxy,
         VAR_POP(x) AS vx, VAR_POP(y) AS vy, MIN(x) = MAX(x) AS xc, MIN(y) = MAX(y) AS yc
  FROM aligned GROUP BY term_a, term_b
),
corr AS (
  SELECT p.term_a, p.term_b, p.term_a || '|' || p.term_b AS pair_key,
         CASE WHEN COALESCE(s.n, 0) < 3 OR s.xc OR s.yc THEN 0.0
              ELSE ROUND(s.cxy / NULLIF(SQRT(s.vx * s.vy), 0), 6) + 0.0 END AS r,
         CAST(COALESCE(s.n, 0) AS BIGINT) AS n_overlap
  FROM pairs p LEFT JOIN stats s ON s.term_a = p.term_a AND s.term_b = p.term_b
)
SELECT term_a, term_b, pair_key, r, n_overlap FROM corr
