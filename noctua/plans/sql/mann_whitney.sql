, rk AS (SELECT category_group, luminosity,
                rank() OVER (ORDER BY luminosity) + (count(*) OVER (PARTITION BY luminosity) - 1) / 2.0 AS r
         FROM integrated),
tt AS (SELECT sum(pow(t, 3) - t) AS ties, sum(t) AS n FROM (SELECT count(*) AS t FROM integrated GROUP BY luminosity)),
g AS (SELECT category_group, count(*) AS n1, sum(r) AS rs FROM rk GROUP BY category_group),
s AS (SELECT g.category_group, g.n1, tt.n - g.n1 AS n2, tt.n,
             g.rs - g.n1 * (g.n1 + 1) / 2.0 AS u0,
             g.n1 * (tt.n - g.n1) / 12.0 * (tt.n + 1 - tt.ties / (tt.n * (tt.n - 1))) AS var
      FROM g, tt),
z AS (SELECT *, CASE WHEN n2 > 0 AND var > 0 THEN u0 END AS u,
             CASE WHEN n2 > 0 AND var > 0 THEN (abs(u0 - n1 * n2 / 2.0) - 0.5) / sqrt(var) END AS z
      FROM s),
tl AS (SELECT *, 1.0 / (1.0 + 0.2316419 * abs(z)) AS t FROM z),
up AS (SELECT *, exp(-z * z / 2.0) / sqrt(2 * pi())
                 * t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))) AS tail
       FROM tl),
p AS (SELECT *, least(1.0, 2.0 * (1.0 - CASE WHEN z >= 0 THEN 1.0 - tail ELSE tail END)) AS p FROM up),
st AS (SELECT category_group, avg(luminosity) AS mean, quantile_cont(luminosity, 0.5) AS median
       FROM integrated GROUP BY category_group)
SELECT p.category_group, p.n1, CAST(p.n2 AS BIGINT) AS n2, p.u, p.z, p.p,
       CASE WHEN p.p IS NOT NULL THEN p.p < 0.05 END AS significant,
       CASE WHEN p.p IS NULL THEN NULL WHEN p.p < 0.001 THEN '***' WHEN p.p < 0.01 THEN '**'
            WHEN p.p < 0.05 THEN '*' ELSE 'ns' END AS stars,
       p.n1 <= 8 OR p.n2 <= 8 AS small_sample, st.mean, st.median
FROM p JOIN st USING (category_group)
