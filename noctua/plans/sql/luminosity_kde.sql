, s AS (SELECT count(*) AS n, stddev_samp(luminosity) * pow(count(*), -0.2) AS h,
               min(luminosity) AS lo, max(luminosity) AS hi
        FROM integrated HAVING count(*) >= 2 AND stddev_samp(luminosity) > 0),
x AS (SELECT CAST(j AS INTEGER) AS step, lo + j * (hi - lo) / 99.0 AS x, n, h FROM s, range(0, 100) r(j))
SELECT x.step, x.x, sum(exp(-((x.x - i.luminosity) / x.h) * ((x.x - i.luminosity) / x.h) / 2.0)) / (x.n * x.h * sqrt(2 * pi())) AS density
FROM x, integrated i GROUP BY x.step, x.x, x.n, x.h
