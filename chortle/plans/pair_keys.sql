WITH totals AS (
  SELECT term, CAST(SUM(match_count) AS BIGINT) AS total
  FROM ngram_counts WHERE year > 1980 GROUP BY term
),
top AS (
  SELECT term, total, CAST(ROW_NUMBER() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank
  FROM totals QUALIFY rank <= 500
)
SELECT a.term AS term_a, b.term AS term_b, greatest(a.term, b.term) || '|' || least(a.term, b.term) AS pair_key FROM top a JOIN top b ON a.term <> b.term
