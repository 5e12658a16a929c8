SELECT locality, count(*) AS n, avg(luminosity) AS mean_luminosity,
       quantile_cont(luminosity, 0.5) AS median_luminosity,
       100.0 * count(*) FILTER (WHERE zone >= 4) / count(*) AS bright_pct
FROM integrated GROUP BY locality
