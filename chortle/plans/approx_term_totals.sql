WITH totals AS (
  SELECT term, CAST(SUM(match_count) AS BIGINT) AS total
  FROM ngram_counts WHERE year > 1980 GROUP BY term
)
SELECT term, CAST(total AS DOUBLE) AS total_estimate FROM totals
