WITH parsed AS (
  SELECT shard, line, f,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count
  FROM (SELECT shard, line, regexp_extract_all(line, '[^ \t]+') AS f FROM ngram_lines)
),
classified AS (
  SELECT shard, line, f[1] AS term, year, match_count,
         CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN year IS NULL THEN 'bad_year'
              WHEN match_count IS NULL THEN 'bad_count' END AS reason
  FROM parsed
)
SELECT shard, term, year, match_count FROM classified WHERE reason IS NULL
