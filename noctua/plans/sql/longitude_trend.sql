SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(longitude) > 0 THEN regr_slope(luminosity, longitude) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(longitude) > 0 THEN regr_intercept(luminosity, longitude) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(longitude) > 0 AND var_samp(luminosity) > 0 THEN corr(longitude, luminosity) END AS r
FROM integrated
