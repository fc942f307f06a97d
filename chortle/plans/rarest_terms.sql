WITH totals AS (
  SELECT term, CAST(SUM(match_count) AS BIGINT) AS total
  FROM ngram_counts WHERE year > 1980 GROUP BY term
),
top AS (
  SELECT term, total, CAST(ROW_NUMBER() OVER (ORDER BY total, term) AS INTEGER) AS rank
  FROM totals QUALIFY rank <= 100
)
SELECT term, total, rank FROM top
