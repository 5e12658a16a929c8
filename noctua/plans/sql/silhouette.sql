, pr AS (SELECT a.fsq_id AS src, a.cluster AS ca, b.cluster AS cb,
                sqrt((a.z_luminosity - b.z_luminosity) * (a.z_luminosity - b.z_luminosity)
                     + (a.z_x - b.z_x) * (a.z_x - b.z_x) + (a.z_y - b.z_y) * (a.z_y - b.z_y)) AS d
         FROM clustered a JOIN clustered b ON a.fsq_id <> b.fsq_id),
m AS (SELECT src, ca, cb, avg(d) AS md FROM pr GROUP BY src, ca, cb),
ab AS (SELECT src, max(md) FILTER (WHERE ca = cb) AS a, min(md) FILTER (WHERE ca <> cb) AS b FROM m GROUP BY src),
s AS (SELECT CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab),
info AS (SELECT count(*) AS n, count(DISTINCT cluster) AS k FROM clustered),
r AS (SELECT n, CASE WHEN n > 10 AND k >= 2 AND k <= n - 1 THEN (SELECT avg(s) FROM s) END AS score FROM info)
SELECT n, score,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 'good' WHEN score > 0.3 THEN 'moderate' ELSE 'poor' END AS quality,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0.7 THEN 'Excellent' WHEN score > 0.5 THEN 'Good'
            WHEN score > 0.3 THEN 'Moderate' WHEN score > 0 THEN 'Weak' ELSE 'Poor' END AS reading
FROM r
