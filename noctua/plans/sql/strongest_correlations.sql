, r AS (SELECT g.category_group,
               corr(CASE WHEN i.category_group = g.category_group THEN 1.0 ELSE 0.0 END, i.luminosity) AS r
        FROM (SELECT DISTINCT category_group FROM integrated) g, integrated i GROUP BY g.category_group),
v AS (SELECT * FROM r WHERE r IS NOT NULL AND isfinite(r))
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, category_group) AS INTEGER) AS rank, category_group, r,
       row_number() OVER (ORDER BY abs(r) DESC, category_group) = 1 AS is_strongest,
       (SELECT count(*) FROM v WHERE abs(r) > 0.3) AS n_above_03
FROM v
