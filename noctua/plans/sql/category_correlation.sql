, r AS (SELECT g.category_group,
               corr(CASE WHEN i.category_group = g.category_group THEN 1.0 ELSE 0.0 END, i.luminosity) AS r
        FROM (SELECT DISTINCT category_group FROM integrated) g, integrated i GROUP BY g.category_group)
SELECT category_group, CASE WHEN isfinite(r) THEN r END AS r,
       CASE WHEN NOT isfinite(r) OR r IS NULL THEN NULL WHEN abs(r) > 0.5 THEN 'Strong' WHEN abs(r) > 0.3 THEN 'Moderate' ELSE 'Weak' END AS strength,
       CASE WHEN NOT isfinite(r) OR r IS NULL THEN NULL WHEN r > 0 THEN 'Positive' ELSE 'Negative' END AS direction
FROM r
