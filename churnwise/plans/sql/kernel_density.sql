-- Gaussian kernel density of monthly charges on a 200-point grid, bandwidth s * n^(-1/5).
WITH v AS (SELECT monthly_charges::DOUBLE AS x FROM account_db WHERE monthly_charges IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT s.*, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT range::INTEGER AS point, p.lo + (range - 1) * (p.hi - p.lo) / 199 AS gx FROM range(1, 201), p)
SELECT g.point, g.gx AS x,
       avg(exp(-0.5 * pow((g.gx - v.x) / p.h, 2))) / (p.h * sqrt(2 * pi())) AS density
FROM g, v, p
GROUP BY g.point, g.gx, p.h
ORDER BY g.point
