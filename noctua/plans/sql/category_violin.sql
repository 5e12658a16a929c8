, s AS (SELECT category_group, count(*) AS n, stddev_samp(luminosity) * pow(count(*), -0.2) AS h,
               min(luminosity) AS lo, max(luminosity) AS hi, avg(luminosity) AS mean,
               quantile_cont(luminosity, 0.5) AS median
        FROM integrated GROUP BY category_group HAVING count(*) >= 2 AND stddev_samp(luminosity) > 0),
x AS (SELECT category_group, CAST(j AS INTEGER) AS step, lo + j * (hi - lo) / 99.0 AS x, n, h, mean, median
      FROM s, range(0, 100) r(j))
SELECT x.category_group, x.step, x.x,
       sum(exp(-((x.x - i.luminosity) / x.h) * ((x.x - i.luminosity) / x.h) / 2.0)) / (x.n * x.h * sqrt(2 * pi())) AS density,
       x.mean, x.median
FROM x JOIN integrated i USING (category_group)
GROUP BY x.category_group, x.step, x.x, x.n, x.h, x.mean, x.median
