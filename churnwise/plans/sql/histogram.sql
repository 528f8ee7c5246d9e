-- 30 equal-width bins of tenure over [min, max], last bin closed, empty bins listed.
WITH s AS (SELECT min(tenure)::DOUBLE AS lo, max(tenure)::DOUBLE AS hi FROM account_db),
b AS (
  SELECT CASE WHEN s.hi = s.lo THEN 1
              ELSE least(floor((tenure - s.lo) / ((s.hi - s.lo) / 30))::INTEGER + 1, 30) END AS bin
  FROM account_db, s WHERE tenure IS NOT NULL),
g AS (SELECT range::INTEGER AS bin FROM range(1, 31))
SELECT g.bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 30) AS lower, s.lo + g.bin * ((s.hi - s.lo) / 30) AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS rows
FROM g, s WHERE s.lo IS NOT NULL
ORDER BY g.bin
