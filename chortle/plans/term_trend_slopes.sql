WITH totals AS (
  SELECT term, SUM(match_count) AS total FROM ngram_counts WHERE year > 1980 GROUP BY term
),
top AS (SELECT term FROM totals ORDER BY total DESC, term LIMIT 500),
slopes AS (
  SELECT term, COUNT(*) AS n_points,
         CASE WHEN MIN(year) < MAX(year) THEN ROUND(REGR_SLOPE(match_count, year), 6) + 0.0 END AS slope
  FROM ngram_counts WHERE year > 1980 AND term IN (SELECT term FROM top) GROUP BY term
)
SELECT term, n_points, slope, CAST(ROW_NUMBER() OVER (ORDER BY slope DESC NULLS LAST, term) AS INTEGER) AS trend_rank
FROM slopes
