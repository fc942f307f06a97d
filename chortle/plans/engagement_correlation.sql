WITH e AS (SELECT CAST(fans AS DOUBLE) AS x, CAST(COALESCE(compliments['funny'], 0) AS DOUBLE) AS y FROM users)
SELECT COUNT(*) AS n_users,
  CASE WHEN COUNT(*) < 2 OR MIN(x) = MAX(x) OR MIN(y) = MAX(y) THEN 0.0
       ELSE ROUND(COVAR_POP(x, y) / SQRT(VAR_POP(x) * VAR_POP(y)), 6) + 0.0 END AS r
FROM e
