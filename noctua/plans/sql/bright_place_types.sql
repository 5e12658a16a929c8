SELECT category_group, count(*) AS n, avg(luminosity) AS mean_luminosity,
       quantile_cont(luminosity, 0.5) AS median_luminosity
FROM integrated GROUP BY category_group
