WITH links AS (
  SELECT DISTINCT user_id AS u, v FROM (SELECT user_id, unnest(friends) AS v FROM users)
  WHERE v <> user_id AND v IN (SELECT user_id FROM users)
),
mutual AS (
  SELECT a.u, b.v AS w, COUNT(*) AS n_mutual
  FROM links a JOIN links b ON b.u = a.v
  WHERE b.v <> a.u GROUP BY a.u, b.v
)
SELECT m.u AS user_id, m.w AS suggested_id, m.n_mutual,
       CAST(ROW_NUMBER() OVER (PARTITION BY m.u ORDER BY m.n_mutual DESC, m.w) AS INTEGER) AS rank
FROM mutual m ANTI JOIN links l ON l.u = m.u AND l.v = m.w
QUALIFY rank <= 10
