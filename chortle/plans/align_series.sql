WITH totals AS (
  SELECT term, CAST(SUM(match_count) AS BIGINT) AS total
  FROM ngram_counts WHERE year > 1980 GROUP BY term
),
top AS (
  SELECT term, total, CAST(ROW_NUMBER() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank
  FROM totals QUALIFY rank <= 500
),
pts AS (SELECT term, year, match_count FROM ngram_counts WHERE year > 1980 AND term IN (SELECT term FROM top))
SELECT a.term AS term_a, b.term AS term_b, a.year, a.match_count AS x, b.match_count AS y
FROM pts a JOIN pts b ON a.year = b.year AND a.term > b.term
