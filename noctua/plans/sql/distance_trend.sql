, d AS (SELECT luminosity, sqrt((longitude - cx) * (longitude - cx) + (latitude - cy) * (latitude - cy)) AS distance
        FROM integrated, (SELECT avg(longitude) AS cx, avg(latitude) AS cy FROM integrated)),
t AS (SELECT count(*) AS n,
             CASE WHEN count(*) >= 2 AND var_samp(distance) > 0 THEN regr_slope(luminosity, distance) END AS slope,
             CASE WHEN count(*) >= 2 AND var_samp(distance) > 0 THEN regr_intercept(luminosity, distance) END AS intercept,
             CASE WHEN count(*) >= 2 AND var_samp(distance) > 0 AND var_samp(luminosity) > 0 THEN corr(distance, luminosity) END AS r
      FROM d)
SELECT n, slope, intercept, r,
       CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.3 AND r < 0 THEN 'decreases'
            WHEN abs(r) > 0.3 AND r > 0 THEN 'increases' ELSE 'none' END AS trend
FROM t
