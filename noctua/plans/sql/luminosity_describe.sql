SELECT count(luminosity) AS count, avg(luminosity) AS mean, stddev_samp(luminosity) AS std,
       min(luminosity) AS min, quantile_cont(luminosity, 0.25) AS q25,
       quantile_cont(luminosity, 0.5) AS median, quantile_cont(luminosity, 0.75) AS q75,
       max(luminosity) AS max
FROM integrated
