, groups AS (SELECT DISTINCT category_group AS v FROM integrated),
vars AS (SELECT 'luminosity' AS v UNION ALL SELECT v FROM groups),
vals AS (SELECT i.fsq_id, va.v,
                CASE WHEN va.v = 'luminosity' THEN i.luminosity
                     WHEN i.category_group = va.v THEN 1.0 ELSE 0.0 END AS x
         FROM integrated i, vars va),
pairs AS (SELECT a.v AS a, b.v AS b, corr(a.x, b.x) AS r, var_pop(a.x) AS va, var_pop(b.x) AS vb
          FROM vals a JOIN vals b USING (fsq_id) GROUP BY a.v, b.v)
SELECT a, b, CASE WHEN va > 0 AND vb > 0 THEN r END AS r FROM pairs
